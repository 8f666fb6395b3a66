-- Coded values outside their allowed sets, compared exactly.
SELECT DISTINCT * FROM (
  SELECT 'po_versions' AS table_name, po_version_id AS row_id, 'order_status' AS field_name,
         order_status AS observed_value
  FROM po_versions WHERE order_status NOT IN ('open', 'closed', 'cancelled', 'on_hold')
  UNION ALL
  SELECT 'po_line_versions', line_version_id, 'line_status', line_status
  FROM po_line_versions WHERE line_status NOT IN ('open', 'closed', 'cancelled', 'on_hold')
  UNION ALL
  SELECT 'receipt_transactions', receipt_id, 'transaction_type', transaction_type
  FROM receipt_transactions WHERE transaction_type NOT IN ('receipt', 'correction', 'reversal')
  UNION ALL
  SELECT 'receipt_transactions', receipt_id, 'allocation_bucket', a.allocation_bucket
  FROM (SELECT receipt_id, unnest(allocations) AS a FROM receipt_transactions)
  WHERE a.allocation_bucket NOT IN ('schedule', 'line_residual')
  UNION ALL
  SELECT 'users', user_id, 'actor_type', actor_type FROM users WHERE actor_type NOT IN ('human', 'system', 'queue')
)
