-- Fragment: replay of every episode's distinct commands, one recursive step per command.
-- Defines the CTEs cmd (distinct commands with approver and suppression checks) and replay.
WITH RECURSIVE cmd AS (
  SELECT c.*,
         row_number() OVER (PARTITION BY c.episode_id ORDER BY c.command_sequence, c.command_id) AS k,
         (c.approver_user_id IS NOT NULL AND c.approver_user_id IS DISTINCT FROM c.actor_user_id
          AND EXISTS (SELECT 1 FROM users u WHERE u.user_id = c.approver_user_id AND u.actor_type = 'human'
                      AND u.active_from <= c.effective_at AND (u.active_to IS NULL OR c.effective_at < u.active_to)))
           AS approver_ok,
         coalesce(c.reason_code IS NOT NULL AND c.evidence_reference IS NOT NULL
                  AND c.expires_at > c.effective_at, false) AS suppress_ok
  FROM (SELECT DISTINCT ON (command_id) * FROM case_commands ORDER BY command_id) c
), steps AS (
  SELECT DISTINCT episode_id, CAST(0 AS BIGINT) AS k, CAST(NULL AS BIGINT) AS command_id,
         CAST(NULL AS VARCHAR) AS outcome, CAST(NULL AS VARCHAR) AS state_before,
         CAST(NULL AS VARCHAR) AS state_after, CAST([] AS STRUCT(key VARCHAR, command VARCHAR)[]) AS used
  FROM cmd
  UNION ALL
  SELECT episode_id, k, command_id,
         CASE WHEN len(hit) > 0 THEN CASE WHEN hit[1].command = command THEN 'replayed' ELSE 'refused' END
              WHEN ns IS NULL THEN 'refused' ELSE 'accepted' END,
         s,
         CASE WHEN len(hit) = 0 AND ns IS NOT NULL THEN ns ELSE s END,
         CASE WHEN len(hit) = 0 AND ns IS NOT NULL AND idempotency_key IS NOT NULL
              THEN list_append(used, {'key': idempotency_key, 'command': command}) ELSE used END
  FROM (
    SELECT o.episode_id, o.k, o.command_id, o.command, o.idempotency_key, p.state_after AS s, p.used,
           list_filter(p.used, lambda x: x.key = o.idempotency_key) AS hit,
           CASE WHEN o.command = 'open' THEN CASE WHEN p.state_after IS NULL THEN 'open' END
                WHEN p.state_after IS NULL THEN NULL
                WHEN o.command = 'assign' THEN
                  CASE WHEN p.state_after = 'closed' THEN NULL WHEN p.state_after = 'open' THEN 'assigned'
                       ELSE p.state_after END
                WHEN o.command = 'transition' THEN
                  CASE WHEN (p.state_after, o.to_state) IN (('open', 'assigned'), ('assigned', 'investigating'),
                              ('investigating', 'action_agreed'), ('action_agreed', 'monitoring'),
                              ('monitoring', 'resolved'), ('resolved', 'closed'), ('resolved', 'investigating'))
                        AND (o.to_state NOT IN ('resolved', 'closed') OR o.approver_ok) THEN o.to_state END
                WHEN o.command = 'add_note' THEN CASE WHEN p.state_after = 'investigating' THEN p.state_after END
                WHEN o.command = 'create_action' THEN
                  CASE WHEN p.state_after = 'investigating' THEN 'action_agreed' END
                WHEN o.command = 'update_action' THEN
                  CASE WHEN p.state_after IN ('action_agreed', 'monitoring') THEN p.state_after END
                WHEN o.command = 'add_observation' THEN CASE WHEN p.state_after = 'monitoring' THEN p.state_after END
                WHEN o.command = 'suppress' THEN
                  CASE WHEN p.state_after NOT IN ('closed', 'suppressed') AND o.suppress_ok AND o.approver_ok
                       THEN 'suppressed' END
           END AS ns
    FROM steps p JOIN cmd o ON o.episode_id = p.episode_id AND o.k = p.k + 1
  )
), replay AS (
  SELECT c.*, s.k AS replay_order, s.outcome, s.state_before, s.state_after
  FROM steps s JOIN cmd c ON c.command_id = s.command_id
)
