-- Allocations whose bucket and schedule reference disagree, once per receipt and sequence.
SELECT DISTINCT receipt_id, a.allocation_sequence AS allocation_sequence,
       CASE WHEN a.allocation_bucket = 'line_residual' THEN 'LINE_RESIDUAL_HAS_SCHEDULE'
            ELSE 'SCHEDULE_BUCKET_MISSING_SCHEDULE' END AS defect
FROM (SELECT receipt_id, unnest(allocations) AS a FROM receipt_transactions)
WHERE (a.allocation_bucket = 'line_residual' AND a.delivery_schedule_id IS NOT NULL)
   OR (a.allocation_bucket = 'schedule' AND a.delivery_schedule_id IS NULL)
