-- Natural keys held by more than one distinct row; keys with a NULL part are skipped.
WITH k AS (
  SELECT 'po_versions' AS table_name, po_id::VARCHAR || '|' || amendment_version::VARCHAR AS key_value, r
  FROM (SELECT DISTINCT *, 1 AS r FROM po_versions) WHERE po_id IS NOT NULL AND amendment_version IS NOT NULL
  UNION ALL
  SELECT 'po_line_versions', po_line_id::VARCHAR || '|' || amendment_version::VARCHAR, 1
  FROM (SELECT DISTINCT * FROM po_line_versions) WHERE po_line_id IS NOT NULL AND amendment_version IS NOT NULL
  UNION ALL
  SELECT 'delivery_schedules', po_line_id::VARCHAR || '|' || source_schedule_key || '|' || schedule_version::VARCHAR, 1
  FROM (SELECT DISTINCT * FROM delivery_schedules)
  WHERE po_line_id IS NOT NULL AND source_schedule_key IS NOT NULL AND schedule_version IS NOT NULL
  UNION ALL
  SELECT 'receipt_transactions', source_system || '|' || receipt_document || '|' || receipt_item_sequence, 1
  FROM (SELECT DISTINCT * FROM receipt_transactions)
  WHERE source_system IS NOT NULL AND receipt_document IS NOT NULL AND receipt_item_sequence IS NOT NULL
  UNION ALL
  SELECT 'demand_requirements', source_requirement_ref || '|' || requirement_version::VARCHAR, 1
  FROM (SELECT DISTINCT * FROM demand_requirements)
  WHERE source_requirement_ref IS NOT NULL AND requirement_version IS NOT NULL
  UNION ALL
  SELECT 'inventory_snapshots', product_id::VARCHAR || '|' || site_id::VARCHAR || '|' ||
         strftime(snapshot_at, '%Y-%m-%d %H:%M:%S') || '|' || snapshot_version::VARCHAR, 1
  FROM (SELECT DISTINCT * FROM inventory_snapshots)
  WHERE product_id IS NOT NULL AND site_id IS NOT NULL AND snapshot_at IS NOT NULL AND snapshot_version IS NOT NULL
)
SELECT table_name, key_value, count(*) AS row_count FROM k GROUP BY table_name, key_value HAVING count(*) > 1
