-- with: _lifecycle_replay
-- What may be done next on each episode in its current state.
, acc AS (SELECT * FROM replay WHERE outcome = 'accepted'),
cur AS (
  SELECT o.episode_id,
         (SELECT a.state_after FROM acc a WHERE a.episode_id = o.episode_id ORDER BY a.replay_order DESC LIMIT 1)
           AS s,
         EXISTS (SELECT 1 FROM acc a WHERE a.episode_id = o.episode_id AND a.command = 'create_action') AS agreed
  FROM acc o WHERE o.command = 'open'
)
SELECT episode_id, s AS current_state, s <> 'closed' AS can_assign, s = 'assigned' AS can_investigate,
       s = 'investigating' AS can_note, s = 'investigating' AS can_agree_action,
       s IN ('action_agreed', 'monitoring') AND agreed AS can_update_action, s = 'action_agreed' AS can_monitor,
       s = 'monitoring' AS can_observe, s = 'monitoring' AS can_resolve, s = 'resolved' AS can_close,
       s = 'resolved' AS can_reopen, s NOT IN ('closed', 'suppressed') AS can_suppress
FROM cur
