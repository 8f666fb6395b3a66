-- Lines whose last receipt (UTC date) came after the earliest committed date.
WITH c AS (
  SELECT po_line_id, min(x.committed_date) AS earliest_commitment
  FROM (SELECT po_line_id, unnest(commitments) AS x FROM delivery_schedules) GROUP BY po_line_id
), r AS (
  SELECT po_line_id, max(CAST(posted_at AS DATE)) AS last_receipt
  FROM (SELECT DISTINCT ON (receipt_id) * FROM receipt_transactions ORDER BY receipt_id)
  WHERE transaction_type = 'receipt' GROUP BY po_line_id
)
SELECT po_line_id, earliest_commitment, last_receipt,
       CAST(date_diff('day', earliest_commitment, last_receipt) AS INTEGER) AS days_late
FROM c JOIN r USING (po_line_id)
WHERE last_receipt > earliest_commitment
