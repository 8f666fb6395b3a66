-- Humans active at 2026-06-30 08:00 UTC, numbered by user code.
SELECT CAST(row_number() OVER (ORDER BY user_code) AS INTEGER) AS sort_order, user_id, user_code, display_name
FROM users
WHERE actor_type = 'human' AND active_from <= TIMESTAMP '2026-06-30 08:00:00'
  AND (active_to IS NULL OR TIMESTAMP '2026-06-30 08:00:00' < active_to)
