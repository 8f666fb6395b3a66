-- The natural key of every distinct extract row: all parts of its own key, else its table and id.
SELECT DISTINCT 'po_versions' AS table_name, po_version_id AS row_id,
       coalesce('po_id=' || po_id || ';amendment_version=' || amendment_version, 'po_versions.id=' || po_version_id)
         AS natural_key FROM po_versions
UNION ALL SELECT DISTINCT 'po_line_versions', line_version_id,
       coalesce('po_line_id=' || po_line_id || ';amendment_version=' || amendment_version, 'po_line_versions.id=' || line_version_id) FROM po_line_versions
UNION ALL SELECT DISTINCT 'delivery_schedules', schedule_id, coalesce('po_line_id=' || po_line_id || ';source_schedule_key=' || source_schedule_key ||
       ';schedule_version=' || schedule_version, 'delivery_schedules.id=' || schedule_id) FROM delivery_schedules
UNION ALL SELECT DISTINCT 'receipt_transactions', receipt_id,
       coalesce('source_system=' || source_system || ';receipt_document=' || receipt_document || ';receipt_item_sequence=' || receipt_item_sequence, 'receipt_transactions.id=' || receipt_id) FROM receipt_transactions
UNION ALL SELECT DISTINCT 'inventory_snapshots', snapshot_id, coalesce('product_id=' || product_id || ';site_id=' || site_id ||
       ';snapshot_at=' || strftime(snapshot_at, '%Y-%m-%d %H:%M:%S') || ';snapshot_version=' || snapshot_version,
       'inventory_snapshots.id=' || snapshot_id) FROM inventory_snapshots
UNION ALL SELECT DISTINCT 'demand_requirements', requirement_id,
       coalesce('source_requirement_ref=' || source_requirement_ref || ';requirement_version=' || requirement_version, 'demand_requirements.id=' || requirement_id)
       FROM demand_requirements
UNION ALL SELECT DISTINCT 'product_versions', product_version_id,
       'product_versions.id=' || product_version_id FROM product_versions
UNION ALL SELECT DISTINCT 'inventory_policies', policy_id, 'inventory_policies.id=' || policy_id FROM inventory_policies
UNION ALL SELECT DISTINCT 'users', user_id, 'users.id=' || user_id FROM users
UNION ALL SELECT DISTINCT 'supplier_performance', snapshot_id, 'supplier_performance.id=' || snapshot_id
       FROM supplier_performance
UNION ALL SELECT DISTINCT 'case_commands', command_id, 'case_commands.id=' || command_id FROM case_commands
UNION ALL SELECT DISTINCT 'line_outcomes', po_line_id, 'line_outcomes.id=' || po_line_id FROM line_outcomes
