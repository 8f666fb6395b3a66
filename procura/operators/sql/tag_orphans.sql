-- Scenario codes on order lines that no registered scenario has, compared exactly.
SELECT DISTINCT po_line_id, scenario_code
FROM (SELECT po_line_id, unnest(string_split(scenario_codes, ';')) AS scenario_code FROM line_scenario_tags)
WHERE scenario_code <> '' AND scenario_code NOT IN (SELECT scenario_code FROM scenario_registry WHERE scenario_code IS NOT NULL)
