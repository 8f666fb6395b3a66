-- with: _lifecycle_replay
-- Headline case counts and the state and severity distributions, in long form.
, acc AS (SELECT * FROM replay WHERE outcome = 'accepted'),
ep AS (
  SELECT o.episode_id, o.severity,
         (SELECT a.state_after FROM acc a WHERE a.episode_id = o.episode_id ORDER BY a.replay_order DESC LIMIT 1)
           AS s,
         (SELECT a.owner_user_id FROM acc a WHERE a.episode_id = o.episode_id AND a.command = 'assign'
          ORDER BY a.replay_order DESC LIMIT 1) AS owner
  FROM acc o WHERE o.command = 'open'
), rows AS (
  SELECT 'active' AS metric, 'all' AS value, count(*) AS episode_count FROM ep WHERE s <> 'closed'
  UNION ALL
  SELECT 'critical_or_high', 'all', count(*) FROM ep WHERE s <> 'closed' AND severity IN ('critical', 'high')
  UNION ALL
  SELECT 'unassigned', 'all', count(*) FROM ep WHERE s <> 'closed' AND owner IS NULL
  UNION ALL
  SELECT 'state', s, count(*) FROM ep GROUP BY s
  UNION ALL
  SELECT 'severity', coalesce(severity, 'unknown'), count(*) FROM ep GROUP BY coalesce(severity, 'unknown')
)
SELECT metric, value, CAST(episode_count AS BIGINT) AS episode_count FROM rows
