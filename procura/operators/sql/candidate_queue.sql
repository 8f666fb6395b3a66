-- with: _decisions
-- Candidates eligible to open a case and linked to none, best first.
SELECT CAST(row_number() OVER (ORDER BY score DESC, residual_value_aud DESC NULLS LAST, po_line_id) AS INTEGER)
         AS queue_rank,
       po_line_id, site_id, supplier_id, score, band, opening_basis, residual_value_aud
FROM decisions WHERE disposition = 'opening-eligible-no-workflow' AND linked_episode_id IS NULL
