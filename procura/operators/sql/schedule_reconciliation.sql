-- Scheduled lines whose schedules, all versions, do not total the current base quantity.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY po_line_id
                                 ORDER BY amendment_version DESC, effective_at DESC, line_version_id) AS rn
    FROM po_line_versions) WHERE rn = 1
), tot AS (
  SELECT po_line_id, sum(scheduled_quantity) AS scheduled_total FROM delivery_schedules GROUP BY po_line_id
)
SELECT t.po_line_id, CAST(t.scheduled_total AS DECIMAL(28,4)) AS scheduled_total, c.base_quantity,
       'SCHEDULE_LINE_QUANTITY_MISMATCH' AS defect
FROM tot t JOIN cur c USING (po_line_id)
WHERE c.base_quantity IS NOT NULL AND round(t.scheduled_total, 4) <> round(c.base_quantity, 4)
