-- with: _risk_rules, _line_exposure
-- Candidates scored with their supplier's median lead time; a late line adds what its family's cap leaves of 10 points.
, lead_times AS (
  SELECT h.supplier_id, CAST(r.completed_at AS DATE) - h.order_date AS days
  FROM line_exposure x JOIN l ON l.po_line_id = x.po_line_id JOIN h ON h.po_id = l.po_id
  JOIN (SELECT po_line_id, max(posted_at) AS completed_at FROM receipt_transactions
        WHERE transaction_type = 'receipt' GROUP BY po_line_id) r ON r.po_line_id = x.po_line_id
  WHERE x.residual_quantity = 0 AND r.completed_at <= TIMESTAMP '2026-06-30 08:00:00'
), baselines AS (
  SELECT supplier_id, CAST(median(days) AS DECIMAL(10,1)) AS baseline_days FROM lead_times GROUP BY supplier_id
), late AS (
  SELECT f.po_line_id, f.supplier_id, b.baseline_days,
         CASE WHEN b.baseline_days IS NULL OR coalesce(f.expected_receipt_date, f.confirmed_date) IS NULL
                THEN 'unavailable'
              WHEN b.baseline_days > 0 AND 10 * (coalesce(f.expected_receipt_date, f.confirmed_date) - f.order_date)
                   > 12 * b.baseline_days THEN 'triggered'
              ELSE 'available-not-triggered' END AS availability_status
  FROM feat f LEFT JOIN baselines b ON b.supplier_id = f.supplier_id
), rescored AS (
  SELECT t.*, CASE WHEN t.availability_status = 'triggered' THEN 10 ELSE 0 END AS gross,
         least(100, greatest(0, (SELECT sum(a.applied_points) FROM applied a WHERE a.po_line_id = t.po_line_id)
           + CASE WHEN t.availability_status = 'triggered'
                  THEN least(10, greatest(0, 40 - (SELECT c.earlier FROM capped c
                                                   WHERE c.po_line_id = t.po_line_id AND c.rule_order = 3))) ELSE 0 END))
           AS score
  FROM late t
)
SELECT po_line_id, supplier_id, baseline_days, availability_status, CAST(gross AS DECIMAL(8,2)) AS gross_points,
       CAST(score AS DECIMAL(5,2)) AS score,
       CASE WHEN score < 30 THEN 'monitor' WHEN score < 50 THEN 'medium' WHEN score < 70 THEN 'high'
            ELSE 'critical' END AS band
FROM rescored
