-- with: _lifecycle_replay
-- Current state, owner, opening and closing of every episode with an accepted open.
, acc AS (SELECT * FROM replay WHERE outcome = 'accepted')
SELECT o.episode_id, o.po_line_id, o.site_id,
       (SELECT a.state_after FROM acc a WHERE a.episode_id = o.episode_id ORDER BY a.replay_order DESC LIMIT 1)
         AS current_state,
       (SELECT a.owner_user_id FROM acc a WHERE a.episode_id = o.episode_id AND a.command = 'assign'
        ORDER BY a.replay_order DESC LIMIT 1) AS current_owner_user_id,
       o.candidate_score, o.severity, o.effective_at AS opened_at,
       (SELECT max(a.effective_at) FROM acc a WHERE a.episode_id = o.episode_id AND a.command = 'transition'
          AND a.to_state = 'closed') AS closed_at
FROM acc o WHERE o.command = 'open'
