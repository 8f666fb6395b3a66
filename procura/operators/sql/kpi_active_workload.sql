-- with: _episodes, _line_exposure
-- Active cases (neither closed nor suppressed) with exposure by severity.
SELECT coalesce(e.severity, 'unknown') AS severity, count(*) AS active_count,
       CAST(coalesce(sum(x.residual_value_aud), 0) AS DECIMAL(28,2)) AS exposure_aud,
       count(*) FILTER (WHERE x.residual_value_aud IS NULL) AS missing_exposure_count
FROM episodes e LEFT JOIN line_exposure x ON x.po_line_id = e.po_line_id
WHERE e.current_state NOT IN ('closed', 'suppressed')
GROUP BY coalesce(e.severity, 'unknown')
