-- with: _lifecycle_replay
-- The unclosed episode of each line and site; the one opened last when several.
, acc AS (SELECT * FROM replay WHERE outcome = 'accepted'),
ep AS (
  SELECT o.episode_id, o.po_line_id, o.site_id, o.effective_at,
         (SELECT a.state_after FROM acc a WHERE a.episode_id = o.episode_id ORDER BY a.replay_order DESC LIMIT 1)
           AS s
  FROM acc o WHERE o.command = 'open'
)
SELECT po_line_id, site_id, episode_id
FROM (SELECT *, row_number() OVER (PARTITION BY po_line_id, site_id ORDER BY effective_at DESC, episode_id DESC) AS rn
      FROM ep WHERE s <> 'closed')
WHERE rn = 1
