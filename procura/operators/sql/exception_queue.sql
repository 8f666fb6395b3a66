-- with: _episodes, _line_exposure
-- Every episode with supplier, residual, exposure and age, ranked by score (NULL last), newest, id.
SELECT CAST(row_number() OVER (ORDER BY e.candidate_score DESC NULLS LAST, e.opened_at DESC, e.episode_id)
            AS INTEGER) AS queue_rank,
       e.episode_id, e.current_state, e.severity, e.candidate_score, x.supplier_id, e.current_owner_user_id,
       x.residual_quantity, x.residual_value_aud,
       CAST(floor((epoch_us(TIMESTAMP '2026-06-30 08:00:00') - epoch_us(e.opened_at)) / 86400000000.0) AS INTEGER)
         AS age_days
FROM episodes e LEFT JOIN line_exposure x ON x.po_line_id = e.po_line_id
