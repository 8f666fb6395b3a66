-- with: _lifecycle_replay
-- How each command uses its idempotency key against the earlier accepted commands of its episode.
SELECT r.command_id, r.episode_id, r.idempotency_key,
       CASE WHEN e.command IS NULL THEN 'first' WHEN e.command = r.command THEN 'replay' ELSE 'conflict' END
         AS key_use
FROM replay r
LEFT JOIN replay e ON e.episode_id = r.episode_id AND e.idempotency_key = r.idempotency_key
 AND e.outcome = 'accepted' AND e.replay_order < r.replay_order
