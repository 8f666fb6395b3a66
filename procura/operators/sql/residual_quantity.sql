-- Outstanding base quantity of every line: quantity basis less everything allocated, never below zero.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY po_line_id
      ORDER BY amendment_version DESC, effective_at DESC, line_version_id) AS rn FROM po_line_versions) WHERE rn = 1
), r AS (SELECT DISTINCT ON (receipt_id) * FROM receipt_transactions ORDER BY receipt_id),
a AS (
  SELECT po_line_id, sum(x.allocated_base_quantity) AS allocated
  FROM (SELECT po_line_id, unnest(allocations) AS x FROM r) GROUP BY po_line_id
), b AS (
  SELECT l.po_line_id,
         CAST(CASE WHEN l.base_quantity > 0 THEN l.base_quantity ELSE l.ordered_quantity END AS DECIMAL(18,4))
           AS quantity_basis,
         CAST(coalesce(a.allocated, 0) AS DECIMAL(28,4)) AS allocated_quantity
  FROM l LEFT JOIN a USING (po_line_id)
)
SELECT po_line_id, quantity_basis, allocated_quantity,
       CAST(greatest(0, quantity_basis - allocated_quantity) AS DECIMAL(28,4)) AS residual_quantity
FROM b
