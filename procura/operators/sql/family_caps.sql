-- with: _risk_rules
-- Rule points with family caps applied, the cut falling on the last rules of a family first.
SELECT po_line_id, component_code, component_family, CAST(gross AS DECIMAL(8,2)) AS gross_points,
       CAST(applied_points - gross AS DECIMAL(8,2)) AS cap_adjustment,
       CAST(applied_points AS DECIMAL(8,2)) AS applied_points,
       CASE WHEN applied_points <> gross THEN 'CAP_' || upper(component_family) || '_' || cap::VARCHAR
            ELSE explanation END AS explanation_code
FROM applied
