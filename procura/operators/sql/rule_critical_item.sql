-- with: _risk_rules
-- One rule of every candidate line.
SELECT po_line_id, component_code, status AS availability_status, CAST(gross AS DECIMAL(8,2)) AS gross_points, explanation AS explanation_code
FROM rules WHERE rule_order = 10
