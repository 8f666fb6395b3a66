-- with: _lifecycle_replay
-- The latest accepted action agreement or update of each episode.
SELECT episode_id, command_id, due_at, payload
FROM (SELECT *, row_number() OVER (PARTITION BY episode_id ORDER BY command_sequence DESC, command_id DESC) AS rn
      FROM replay WHERE outcome = 'accepted' AND command IN ('create_action', 'update_action'))
WHERE rn = 1
