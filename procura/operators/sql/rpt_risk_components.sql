-- with: _risk_rules
-- Every candidate's twelve rules with gross and applied points and the missing-signal flag.
SELECT po_line_id, component_code, component_family, status AS availability_status,
       CAST(gross AS DECIMAL(8,2)) AS gross_points, CAST(applied_points AS DECIMAL(8,2)) AS applied_points,
       status IN ('unavailable', 'invalid') AS is_missing_signal
FROM applied
