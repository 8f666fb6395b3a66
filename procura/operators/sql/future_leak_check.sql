-- Observed instants strictly after the as-of instant (2026-06-30 08:00 UTC).
SELECT DISTINCT * FROM (
  SELECT 'receipt_transactions' AS table_name, receipt_id AS row_id, 'posted_at' AS field_name,
         posted_at AS observed_at FROM receipt_transactions
  UNION ALL SELECT 'inventory_snapshots', snapshot_id, 'snapshot_at', snapshot_at FROM inventory_snapshots
  UNION ALL SELECT 'po_versions', po_version_id, 'effective_at', effective_at FROM po_versions
  UNION ALL SELECT 'po_line_versions', line_version_id, 'effective_at', effective_at FROM po_line_versions
) WHERE observed_at > TIMESTAMP '2026-06-30 08:00:00'
