-- Users with whether each is active at 2026-06-30 08:00 UTC.
SELECT user_id, user_code, display_name, role_classification, actor_type,
       (active_from <= TIMESTAMP '2026-06-30 08:00:00'
        AND (active_to IS NULL OR TIMESTAMP '2026-06-30 08:00:00' < active_to)) AS is_active_now
FROM users
