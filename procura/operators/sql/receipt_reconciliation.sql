-- Receipts whose allocations do not total their absolute base quantity.
WITH r AS (SELECT DISTINCT ON (receipt_id) * FROM receipt_transactions ORDER BY receipt_id),
tot AS (
  SELECT receipt_id, base_quantity,
         coalesce((SELECT sum(x.allocated_base_quantity) FROM (SELECT unnest(allocations) AS x)), 0) AS allocated_total
  FROM r WHERE base_quantity IS NOT NULL
)
SELECT receipt_id, CAST(allocated_total AS DECIMAL(28,4)) AS allocated_total, base_quantity,
       'RECEIPT_ALLOCATION_MISMATCH' AS defect
FROM tot WHERE allocated_total <> abs(base_quantity)
