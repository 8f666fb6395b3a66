-- with: _risk_rules
-- One rule of every candidate line.
SELECT r.po_line_id, r.component_code, r.status AS availability_status,
       CAST(CASE WHEN f.inv_missing THEN NULL WHEN f.pab < 0
                 THEN round_even(CAST(abs(f.pab) AS DOUBLE) / greatest(f.residual_quantity, 1), 4)
                 ELSE 0 END AS DECIMAL(18,4)) AS shortfall_ratio,
       CAST(r.gross AS DECIMAL(8,2)) AS gross_points, r.explanation AS explanation_code
FROM rules r JOIN feat f USING (po_line_id) WHERE r.rule_order = 5
