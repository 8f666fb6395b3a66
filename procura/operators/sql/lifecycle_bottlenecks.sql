-- with: _lifecycle_replay
-- Stays of cases in each state but closed: how many, how many still run, and how long they last.
, moves AS (
  SELECT episode_id, state_after AS state, effective_at AS started,
         lead(effective_at) OVER (PARTITION BY episode_id ORDER BY replay_order) AS ended
  FROM replay WHERE outcome = 'accepted' AND state_after IS DISTINCT FROM state_before
), stays AS (
  SELECT *, coalesce(ended > TIMESTAMP '2026-06-30 08:00:00', true) AS running,
         (epoch_us(ended) - epoch_us(started)) / 3.6e9 AS hours
  FROM moves WHERE started <= TIMESTAMP '2026-06-30 08:00:00' AND state <> 'closed'
)
SELECT state, count(*) AS stay_count, count(DISTINCT episode_id) AS episode_count,
       count(*) FILTER (running) AS running_count, avg(hours) FILTER (NOT running) AS mean_hours,
       median(hours) FILTER (NOT running) AS median_hours,
       (epoch_us(TIMESTAMP '2026-06-30 08:00:00') - min(epoch_us(started)) FILTER (running)) / 3.6e9 AS longest_running_hours
FROM stays GROUP BY state
