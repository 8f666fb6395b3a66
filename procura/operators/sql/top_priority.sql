-- with: _episodes, _line_exposure
-- The ten most urgent unclosed episodes by score, then exposure (NULL as 0), then queue order.
, q AS (
  SELECT e.episode_id, e.current_state, e.candidate_score, x.residual_value_aud,
         row_number() OVER (ORDER BY e.candidate_score DESC NULLS LAST, e.opened_at DESC, e.episode_id) AS queue_rank
  FROM episodes e LEFT JOIN line_exposure x ON x.po_line_id = e.po_line_id
), p AS (
  SELECT *, row_number() OVER (ORDER BY coalesce(candidate_score, 0) DESC, coalesce(residual_value_aud, 0) DESC,
                                        queue_rank) AS priority_rank
  FROM q WHERE current_state <> 'closed'
)
SELECT CAST(priority_rank AS INTEGER) AS priority_rank, episode_id, candidate_score, residual_value_aud
FROM p WHERE priority_rank <= 10
