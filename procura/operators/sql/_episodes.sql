-- with: _lifecycle_replay
-- Fragment: the episode projection (CTE episodes) from the accepted commands.
, acc AS (SELECT * FROM replay WHERE outcome = 'accepted'),
episodes AS (
  SELECT o.episode_id, o.po_line_id, o.site_id, o.candidate_score, o.severity, o.effective_at AS opened_at,
         (SELECT a.state_after FROM acc a WHERE a.episode_id = o.episode_id ORDER BY a.replay_order DESC LIMIT 1)
           AS current_state,
         (SELECT a.owner_user_id FROM acc a WHERE a.episode_id = o.episode_id AND a.command = 'assign'
          ORDER BY a.replay_order DESC LIMIT 1) AS current_owner_user_id
  FROM acc o WHERE o.command = 'open'
)
