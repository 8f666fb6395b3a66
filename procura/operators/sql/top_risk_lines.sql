-- with: _risk_rules
-- The 50 highest-scored candidates with supplier, exposure, band and opening basis.
, ranked AS (
  SELECT f.po_line_id, f.supplier_id, f.residual_value_aud, CAST(s.score AS DECIMAL(5,2)) AS score,
         CASE WHEN s.score < 30 THEN 'monitor' WHEN s.score < 50 THEN 'medium' WHEN s.score < 70 THEN 'high'
              ELSE 'critical' END AS band,
         CASE WHEN s.score >= 50 THEN 'OPEN_SCORE'
              WHEN (s.critical OR coalesce(f.residual_value_aud >= 100000, false))
                   AND f.need_date - f.as_of_date BETWEEN 0 AND 7 AND s.missing > 0 THEN 'OPEN_CRITICAL_DATA_GAP'
              WHEN (s.critical OR coalesce(f.residual_value_aud >= 100000, false)) AND s.score >= 30
                   AND f.need_date - f.as_of_date BETWEEN 0 AND 14 THEN 'OPEN_CONTROLLED_ORDER' END AS opening_basis,
         row_number() OVER (ORDER BY s.score DESC, f.residual_value_aud DESC NULLS LAST, f.po_line_id) AS rk
  FROM feat f JOIN scored s USING (po_line_id)
)
SELECT CAST(rk AS INTEGER) AS rank, po_line_id, supplier_id, residual_value_aud, score, band, opening_basis
FROM ranked WHERE rk <= 50
