-- with: _risk_rules
-- Score, band, missing signals and confidence of every candidate line.
SELECT po_line_id, CAST(score AS DECIMAL(5,2)) AS score,
       CASE WHEN score < 30 THEN 'monitor' WHEN score < 50 THEN 'medium' WHEN score < 70 THEN 'high'
            ELSE 'critical' END AS band,
       CAST(missing AS INTEGER) AS missing_signal_count,
       CASE WHEN missing > 0 THEN 'qualified' ELSE 'complete' END AS confidence
FROM scored
