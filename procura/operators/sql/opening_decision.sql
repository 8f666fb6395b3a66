-- with: _risk_rules, _lifecycle_replay
-- Whether each candidate should open a case and why, or the active episode it links to.
, acc AS (SELECT * FROM replay WHERE outcome = 'accepted'),
ep AS (
  SELECT o.episode_id, o.po_line_id, o.site_id, o.effective_at,
         (SELECT a.state_after FROM acc a WHERE a.episode_id = o.episode_id ORDER BY a.replay_order DESC LIMIT 1)
           AS s
  FROM acc o WHERE o.command = 'open'
), link AS (
  SELECT po_line_id, site_id, episode_id
  FROM (SELECT *, row_number() OVER (PARTITION BY po_line_id, site_id ORDER BY effective_at DESC, episode_id DESC)
          AS rn FROM ep WHERE s <> 'closed') WHERE rn = 1
), decided AS (
  SELECT f.po_line_id, f.site_id, CAST(s.score AS DECIMAL(5,2)) AS score,
         CASE WHEN s.score >= 50 THEN 'OPEN_SCORE'
              WHEN (s.critical OR coalesce(f.residual_value_aud >= 100000, false))
                   AND f.need_date - f.as_of_date BETWEEN 0 AND 7 AND s.missing > 0 THEN 'OPEN_CRITICAL_DATA_GAP'
              WHEN (s.critical OR coalesce(f.residual_value_aud >= 100000, false)) AND s.score >= 30
                   AND f.need_date - f.as_of_date BETWEEN 0 AND 14 THEN 'OPEN_CONTROLLED_ORDER' END AS opening_basis,
         k.episode_id AS linked_episode_id
  FROM feat f JOIN scored s USING (po_line_id)
  LEFT JOIN link k ON k.po_line_id = f.po_line_id AND k.site_id = f.site_id
)
SELECT po_line_id, site_id, score, opening_basis,
       CASE WHEN linked_episode_id IS NOT NULL THEN 'linked-existing-active-episode'
            WHEN opening_basis IS NOT NULL THEN 'opening-eligible-no-workflow'
            ELSE 'below-opening-threshold' END AS disposition,
       linked_episode_id
FROM decided
