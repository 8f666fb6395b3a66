-- with: _lifecycle_replay
-- One numbered event per accepted command, two for an action agreement (state change first).
, ev AS (
  SELECT episode_id, replay_order, 0 AS part, command_id,
         CASE command WHEN 'open' THEN 'episode_opened' WHEN 'assign' THEN 'owner_assigned'
              WHEN 'transition' THEN CASE WHEN state_before = 'resolved' AND to_state = 'investigating'
                                          THEN 'reopened' ELSE 'state_changed' END
              WHEN 'add_note' THEN 'note_added' WHEN 'create_action' THEN 'state_changed'
              WHEN 'update_action' THEN 'action_recorded' WHEN 'add_observation' THEN 'observation_added'
              WHEN 'suppress' THEN 'state_changed' END AS event_type,
         effective_at, actor_user_id, reason_code, state_before AS before_state, state_after AS after_state
  FROM replay WHERE outcome = 'accepted'
  UNION ALL
  SELECT episode_id, replay_order, 1, command_id, 'action_recorded', effective_at, actor_user_id, reason_code,
         state_after, state_after
  FROM replay WHERE outcome = 'accepted' AND command = 'create_action'
)
SELECT episode_id, CAST(row_number() OVER (PARTITION BY episode_id ORDER BY replay_order, part) AS INTEGER)
         AS event_sequence,
       command_id, event_type, effective_at, actor_user_id, reason_code, before_state, after_state
FROM ev
