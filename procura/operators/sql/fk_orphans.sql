-- References to ids that do not exist; NULL references pass.
WITH refs AS (
  SELECT 'po_line_versions' AS table_name, line_version_id AS row_id, 'product_id' AS field_name, product_id AS ref
  FROM po_line_versions
  UNION ALL SELECT 'po_line_versions', line_version_id, 'po_id', po_id FROM po_line_versions
  UNION ALL SELECT 'delivery_schedules', schedule_id, 'po_line_id', po_line_id FROM delivery_schedules
  UNION ALL SELECT 'receipt_transactions', receipt_id, 'po_line_id', po_line_id FROM receipt_transactions
  UNION ALL SELECT 'receipt_transactions', receipt_id, 'corrects_receipt_id', corrects_receipt_id
  FROM receipt_transactions
  UNION ALL SELECT 'receipt_transactions', receipt_id, 'delivery_schedule_id', a.delivery_schedule_id
  FROM (SELECT receipt_id, unnest(allocations) AS a FROM receipt_transactions)
  UNION ALL SELECT 'case_commands', command_id, 'actor_user_id', actor_user_id FROM case_commands
  UNION ALL SELECT 'case_commands', command_id, 'owner_user_id', owner_user_id FROM case_commands
  UNION ALL SELECT 'case_commands', command_id, 'approver_user_id', approver_user_id FROM case_commands
), parents AS (
  SELECT 'product_id' AS field_name, product_id AS id FROM product_versions
  UNION ALL SELECT 'po_id', po_id FROM po_versions
  UNION ALL SELECT 'po_line_id', po_line_id FROM po_line_versions
  UNION ALL SELECT 'corrects_receipt_id', receipt_id FROM receipt_transactions
  UNION ALL SELECT 'delivery_schedule_id', schedule_id FROM delivery_schedules
  UNION ALL SELECT 'actor_user_id', user_id FROM users
  UNION ALL SELECT 'owner_user_id', user_id FROM users
  UNION ALL SELECT 'approver_user_id', user_id FROM users
)
SELECT DISTINCT r.table_name, r.row_id, r.field_name, r.ref AS missing_id
FROM refs r
WHERE r.ref IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM parents p WHERE p.field_name = r.field_name AND p.id = r.ref)
