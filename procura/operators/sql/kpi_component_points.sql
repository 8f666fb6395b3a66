-- with: _risk_rules
-- Applied points and missing signals by rule family, rule and status.
SELECT component_family, component_code, status AS availability_status, count(*) AS row_count,
       CAST(sum(applied_points) AS DECIMAL(18,2)) AS applied_points,
       count(*) FILTER (WHERE status IN ('unavailable', 'invalid')) AS missing_signal_count
FROM applied GROUP BY component_family, component_code, status
