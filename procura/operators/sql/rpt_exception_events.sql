-- with: _lifecycle_replay
-- Every episode event with its transition, reopen flag and whether its command carried text or payload.
, ev AS (
  SELECT episode_id, replay_order, 0 AS part, command_id,
         CASE command WHEN 'open' THEN 'episode_opened' WHEN 'assign' THEN 'owner_assigned'
              WHEN 'transition' THEN CASE WHEN state_before = 'resolved' AND to_state = 'investigating'
                                          THEN 'reopened' ELSE 'state_changed' END
              WHEN 'add_note' THEN 'note_added' WHEN 'create_action' THEN 'state_changed'
              WHEN 'update_action' THEN 'action_recorded' WHEN 'add_observation' THEN 'observation_added'
              WHEN 'suppress' THEN 'state_changed' END AS event_type,
         effective_at, state_before AS b, state_after AS a, reason_text, payload
  FROM replay WHERE outcome = 'accepted'
  UNION ALL
  SELECT episode_id, replay_order, 1, command_id, 'action_recorded', effective_at, state_after, state_after,
         reason_text, payload
  FROM replay WHERE outcome = 'accepted' AND command = 'create_action'
)
SELECT episode_id, CAST(row_number() OVER (PARTITION BY episode_id ORDER BY replay_order, part) AS INTEGER)
         AS event_sequence,
       event_type, effective_at,
       CASE WHEN b IS DISTINCT FROM a THEN b END AS from_state, CASE WHEN b IS DISTINCT FROM a THEN a END AS to_state,
       event_type = 'reopened' AS is_reopen_event, reason_text IS NOT NULL AS has_reason_text,
       payload IS NOT NULL AS has_payload
FROM ev
