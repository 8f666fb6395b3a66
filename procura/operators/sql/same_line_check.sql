-- Allocations naming an existing schedule of another order line.
SELECT DISTINCT r.receipt_id, r.a.allocation_sequence AS allocation_sequence, r.po_line_id AS receipt_line_id,
       s.po_line_id AS schedule_line_id, 'RECEIPT_SCHEDULE_LINE_MISMATCH' AS defect
FROM (SELECT receipt_id, po_line_id, unnest(allocations) AS a FROM receipt_transactions) r
JOIN delivery_schedules s ON s.schedule_id = r.a.delivery_schedule_id
WHERE s.po_line_id <> r.po_line_id
