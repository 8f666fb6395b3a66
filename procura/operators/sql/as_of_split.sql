-- Every distinct receipt, labelled operational (posted at or before as-of) or evaluation-only.
SELECT DISTINCT receipt_id, po_line_id, posted_at,
       CASE WHEN posted_at <= TIMESTAMP '2026-06-30 08:00:00' THEN 'operational' ELSE 'evaluation_only' END
         AS visibility
FROM receipt_transactions
