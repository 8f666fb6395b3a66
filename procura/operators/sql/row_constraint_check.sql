-- Extract rows breaking a named row constraint (a NULL predicate passes), named by their natural key.
WITH f AS (
  SELECT 'po_line_versions' AS table_name, line_version_id AS row_id, 'positive_ordered_quantity' AS constraint_name,
         coalesce('po_line_id=' || po_line_id || ';amendment_version=' || amendment_version, 'po_line_versions.id=' || line_version_id) AS natural_key
  FROM po_line_versions WHERE NOT (ordered_quantity > 0)
  UNION ALL
  SELECT 'delivery_schedules', schedule_id, 'positive_scheduled_quantity',
         coalesce('po_line_id=' || po_line_id || ';source_schedule_key=' || source_schedule_key ||
                  ';schedule_version=' || schedule_version, 'delivery_schedules.id=' || schedule_id)
  FROM delivery_schedules WHERE NOT (scheduled_quantity > 0)
  UNION ALL
  SELECT 'receipt_transactions', receipt_id, 'nonzero_source_quantity',
         coalesce('source_system=' || source_system || ';receipt_document=' || receipt_document || ';receipt_item_sequence=' || receipt_item_sequence, 'receipt_transactions.id=' || receipt_id)
  FROM receipt_transactions WHERE NOT (source_quantity <> 0)
  UNION ALL
  SELECT 'receipt_transactions', receipt_id, 'nonzero_base_quantity',
         coalesce('source_system=' || source_system || ';receipt_document=' || receipt_document || ';receipt_item_sequence=' || receipt_item_sequence, 'receipt_transactions.id=' || receipt_id)
  FROM receipt_transactions WHERE NOT (base_quantity IS NULL OR base_quantity <> 0)
  UNION ALL
  SELECT 'receipt_transactions', receipt_id, 'nonnegative_allocated_base_quantity',
         coalesce('source_system=' || source_system || ';receipt_document=' || receipt_document || ';receipt_item_sequence=' || receipt_item_sequence, 'receipt_transactions.id=' || receipt_id)
  FROM (SELECT receipt_id, source_system, receipt_document, receipt_item_sequence, unnest(allocations) AS a FROM receipt_transactions)
  WHERE NOT (a.allocated_base_quantity >= 0)
  UNION ALL
  SELECT 'demand_requirements', requirement_id, 'nonnegative_required_quantity',
         coalesce('source_requirement_ref=' || source_requirement_ref || ';requirement_version=' || requirement_version, 'demand_requirements.id=' || requirement_id)
  FROM demand_requirements WHERE NOT (required_quantity >= 0)
  UNION ALL
  SELECT 'inventory_policies', policy_id, 'valid_interval', 'inventory_policies.id=' || policy_id
  FROM inventory_policies WHERE NOT (effective_to IS NULL OR effective_to > effective_from)
  UNION ALL
  SELECT 'inventory_policies', policy_id, 'nonnegative_safety_stock', 'inventory_policies.id=' || policy_id
  FROM inventory_policies WHERE NOT (safety_stock_quantity >= 0)
  UNION ALL
  SELECT 'product_versions', product_version_id, 'valid_interval',
         'product_versions.id=' || product_version_id
  FROM product_versions WHERE NOT (effective_to IS NULL OR effective_to > effective_from)
  UNION ALL
  SELECT 'product_versions', product_version_id, 'positive_integral_conversion_factor',
         'product_versions.id=' || product_version_id
  FROM product_versions WHERE NOT (pack_factor > 0 AND pack_factor = trunc(pack_factor))
  UNION ALL
  SELECT 'supplier_performance', snapshot_id, 'valid_window', 'supplier_performance.id=' || snapshot_id
  FROM supplier_performance WHERE NOT (window_end > window_start)
  UNION ALL
  SELECT 'supplier_performance', snapshot_id, 'nonnegative_denominator_count', 'supplier_performance.id=' || snapshot_id
  FROM supplier_performance WHERE NOT (denominator_count >= 0)
  UNION ALL
  SELECT 'case_commands', command_id, 'score_range', 'case_commands.id=' || command_id
  FROM case_commands WHERE NOT (candidate_score >= 0 AND candidate_score <= 100)
  UNION ALL
  SELECT 'case_commands', command_id, 'valid_suppression_interval', 'case_commands.id=' || command_id
  FROM case_commands WHERE NOT (command <> 'suppress' OR expires_at IS NULL OR expires_at > effective_at)
)
SELECT DISTINCT table_name, row_id, constraint_name, natural_key FROM f
