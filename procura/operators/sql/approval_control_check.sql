-- Commands needing approval whose approver fails a control, with the first failing reason.
WITH c AS (
  SELECT DISTINCT ON (command_id) * FROM case_commands
  WHERE (command = 'transition' AND to_state IN ('resolved', 'closed')) OR command = 'suppress'
  ORDER BY command_id
), r AS (
  SELECT c.command_id, c.episode_id, c.approver_user_id,
         CASE WHEN c.approver_user_id IS NULL THEN 'APPROVER_MISSING'
              WHEN c.approver_user_id = c.actor_user_id THEN 'SELF_APPROVAL'
              WHEN u.user_id IS NULL THEN 'APPROVER_UNKNOWN'
              WHEN u.actor_type <> 'human' THEN 'APPROVER_NOT_HUMAN'
              WHEN NOT (u.active_from <= c.effective_at AND (u.active_to IS NULL OR c.effective_at < u.active_to))
                THEN 'APPROVER_INACTIVE' END AS reason
  FROM c LEFT JOIN users u ON u.user_id = c.approver_user_id
)
SELECT * FROM r WHERE reason IS NOT NULL
