-- Over-allocated schedules and negative line-residual buckets under signed net allocations.
WITH r AS (SELECT DISTINCT ON (receipt_id) * FROM receipt_transactions ORDER BY receipt_id),
a AS (
  SELECT po_line_id, x.allocation_bucket AS bucket, x.delivery_schedule_id AS schedule_id,
         x.allocated_base_quantity * CASE WHEN transaction_type = 'reversal' OR base_quantity < 0 THEN -1 ELSE 1 END
           AS signed
  FROM (SELECT *, unnest(allocations) AS x FROM r)
),
s AS (
  SELECT a.schedule_id, sum(signed) AS net FROM a WHERE bucket = 'schedule' AND schedule_id IS NOT NULL
  GROUP BY a.schedule_id
),
l AS (SELECT po_line_id, sum(signed) AS net FROM a WHERE bucket = 'line_residual' GROUP BY po_line_id)
SELECT 'SCHEDULE_OVER_ALLOCATED' AS defect, s.schedule_id AS subject_id, CAST(s.net AS DECIMAL(28,4)) AS net_quantity
FROM s JOIN delivery_schedules d ON d.schedule_id = s.schedule_id
WHERE s.net > d.scheduled_quantity + 0.0001
UNION ALL
SELECT 'NEGATIVE_RESIDUAL_BUCKET', po_line_id, CAST(net AS DECIMAL(28,4)) FROM l WHERE net < -0.0001
