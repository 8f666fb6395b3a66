-- Free-text cells holding an e-mail address or a credential marker, ignoring case.
WITH cells AS (
  SELECT 'case_commands' AS table_name, command_id AS row_id, 'reason_text' AS field_name, reason_text AS v
  FROM case_commands
  UNION ALL SELECT 'case_commands', command_id, 'payload', payload FROM case_commands
  UNION ALL SELECT 'case_commands', command_id, 'evidence_reference', evidence_reference FROM case_commands
  UNION ALL SELECT 'product_versions', product_version_id, 'description', description FROM product_versions
  UNION ALL SELECT 'users', user_id, 'display_name', display_name FROM users
)
SELECT DISTINCT table_name, row_id, field_name FROM cells
WHERE v IS NOT NULL AND (
  regexp_matches(lower(v), '[a-z0-9._%+-]+@[a-z0-9-]+(\.[a-z0-9-]+)*\.[a-z]{2,}')
  OR contains(lower(v), 'password') OR contains(lower(v), 'passwd') OR contains(lower(v), 'api_key')
  OR contains(lower(v), 'secret=') OR contains(lower(v), 'bearer '))
