-- with: _lifecycle_replay
-- Accepted suppressions with the episode's current state and expiry flags at 2026-06-30 08:00 UTC.
, acc AS (SELECT * FROM replay WHERE outcome = 'accepted')
SELECT s.command_id, s.episode_id,
       (SELECT a.state_after FROM acc a WHERE a.episode_id = s.episode_id ORDER BY a.replay_order DESC LIMIT 1)
         AS current_state,
       (epoch_us(s.expires_at) - epoch_us(s.effective_at)) / 3600000000.0 AS hours,
       (s.effective_at <= TIMESTAMP '2026-06-30 08:00:00' AND TIMESTAMP '2026-06-30 08:00:00' < s.expires_at)
         AS in_effect,
       (s.expires_at <= TIMESTAMP '2026-06-30 08:00:00') AS expired,
       (s.effective_at <= TIMESTAMP '2026-06-30 08:00:00' AND TIMESTAMP '2026-06-30 08:00:00' < s.expires_at
        AND s.expires_at <= TIMESTAMP '2026-07-07 08:00:00') AS expiring_soon
FROM acc s WHERE s.command = 'suppress'
