-- Expected (earliest scheduled) and confirmed (latest confirmed, else latest committed) date of every line.
WITH s AS (
  SELECT po_line_id, min(expected_date) AS expected_receipt_date, max(confirmed_date) AS latest_confirmed
  FROM delivery_schedules GROUP BY po_line_id
), c AS (
  SELECT po_line_id, max(x.committed_date) AS latest_committed
  FROM (SELECT po_line_id, unnest(commitments) AS x FROM delivery_schedules) GROUP BY po_line_id
)
SELECT l.po_line_id, s.expected_receipt_date, coalesce(s.latest_confirmed, c.latest_committed) AS confirmed_date
FROM (SELECT DISTINCT po_line_id FROM po_line_versions) l
LEFT JOIN s USING (po_line_id) LEFT JOIN c USING (po_line_id)
