-- with: _lifecycle_replay
-- Fragment (CTE walk): per line and site, in opening order: a new episode, or a link to the line's opened episode not yet closed.
, acc AS (SELECT * FROM replay WHERE outcome = 'accepted'),
ep AS (
  SELECT o.episode_id, o.po_line_id, o.site_id, o.effective_at AS opened_at,
         (SELECT max(a.effective_at) FROM acc a WHERE a.episode_id = o.episode_id AND a.command = 'transition'
            AND a.to_state = 'closed') AS closed_at,
         row_number() OVER (PARTITION BY o.po_line_id, o.site_id ORDER BY o.effective_at, o.episode_id) AS n
  FROM acc o WHERE o.command = 'open'
), walk AS (
  SELECT e.po_line_id, e.site_id, e.n, e.episode_id, 'opened-new-episode' AS disposition,
         CAST(NULL AS BIGINT) AS linked_episode_id, 1 AS episode_sequence,
         e.episode_id AS cur, e.closed_at AS cur_closed, 1 AS seq
  FROM ep e WHERE e.n = 1
  UNION ALL
  SELECT e.po_line_id, e.site_id, e.n, e.episode_id,
         CASE WHEN w.cur_closed IS NULL OR w.cur_closed >= e.opened_at THEN 'candidate_linked'
              ELSE 'opened-new-episode' END,
         CASE WHEN w.cur_closed IS NULL OR w.cur_closed >= e.opened_at THEN w.cur END,
         CASE WHEN w.cur_closed IS NULL OR w.cur_closed >= e.opened_at THEN NULL ELSE w.seq + 1 END,
         CASE WHEN w.cur_closed IS NULL OR w.cur_closed >= e.opened_at THEN w.cur ELSE e.episode_id END,
         CASE WHEN w.cur_closed IS NULL OR w.cur_closed >= e.opened_at THEN w.cur_closed ELSE e.closed_at END,
         CASE WHEN w.cur_closed IS NULL OR w.cur_closed >= e.opened_at THEN w.seq ELSE w.seq + 1 END
  FROM walk w JOIN ep e ON e.po_line_id IS NOT DISTINCT FROM w.po_line_id
   AND e.site_id IS NOT DISTINCT FROM w.site_id AND e.n = w.n + 1
)
