-- with: _risk_rules
-- One rule of every candidate line.
SELECT r.po_line_id, r.component_code, r.status AS availability_status,
       CAST(f.expected_receipt_date - f.need_date AS INTEGER) AS days_after_need,
       CAST(r.gross AS DECIMAL(8,2)) AS gross_points, r.explanation AS explanation_code
FROM rules r JOIN feat f USING (po_line_id) WHERE r.rule_order = 2
