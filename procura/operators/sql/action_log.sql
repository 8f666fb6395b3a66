-- with: _lifecycle_replay
-- Notes, agreements, updates and observations per episode, agreements and updates superseded by a later update.
, a AS (SELECT * FROM replay WHERE outcome = 'accepted'
        AND command IN ('add_note', 'create_action', 'update_action', 'add_observation'))
SELECT a.episode_id, CAST(row_number() OVER (PARTITION BY a.episode_id ORDER BY a.replay_order) AS INTEGER)
         AS action_sequence,
       a.command_id,
       CASE a.command WHEN 'add_note' THEN 'note' WHEN 'create_action' THEN 'action_agreement'
                      WHEN 'update_action' THEN 'action_update' ELSE 'monitoring_observation' END AS category,
       CASE WHEN a.command IN ('create_action', 'update_action') AND EXISTS (
              SELECT 1 FROM a u WHERE u.command = 'update_action' AND u.supersedes_action_id = a.command_id
                AND u.episode_id = a.episode_id AND u.replay_order > a.replay_order)
            THEN 'superseded' ELSE 'active' END AS status,
       a.due_at, a.reason_text, a.payload
FROM a
