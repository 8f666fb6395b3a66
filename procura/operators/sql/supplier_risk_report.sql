-- with: _risk_rules, _open_episodes, _line_exposure
-- Per supplier: lines at risk and their value, active and recurring cases, on-time-in-full rate over all sites.
, names AS (
  SELECT supplier_id, regexp_replace(supplier_name, '^\s+|\s+$', '', 'g') AS supplier_name
  FROM (SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY effective_at DESC, po_version_id DESC) AS rn
        FROM po_versions) WHERE rn = 1
), at_risk AS (
  SELECT f.supplier_id, count(*) AS candidate_lines, count(*) FILTER (WHERE s.score >= 50) AS high_risk_lines,
         sum(f.residual_value_aud) AS exposure_aud, count(*) FILTER (WHERE f.residual_value_aud IS NULL) AS unpriced_lines
  FROM feat f JOIN scored s ON s.po_line_id = f.po_line_id GROUP BY f.supplier_id
), states AS (
  SELECT w.*, x.supplier_id, (SELECT a.state_after FROM acc a WHERE a.episode_id = w.episode_id
                              ORDER BY a.replay_order DESC LIMIT 1) AS state
  FROM walk w JOIN line_exposure x ON x.po_line_id = w.po_line_id
), cases AS (
  SELECT supplier_id, count(*) FILTER (WHERE state NOT IN ('closed', 'suppressed')) AS active_cases,
         count(DISTINCT (po_line_id, site_id)) FILTER (WHERE episode_sequence > 1) AS recurring_lines
  FROM states GROUP BY supplier_id
), rates AS (
  SELECT supplier_id, sum(numerator_count) AS num, sum(denominator_count) AS den FROM supplier_performance
  WHERE window_start >= DATE '2026-06-30' - INTERVAL 365 DAY AND window_end <= DATE '2026-06-30' GROUP BY supplier_id
)
SELECT n.supplier_id, n.supplier_name, coalesce(r.candidate_lines, 0) AS candidate_lines,
       coalesce(r.high_risk_lines, 0) AS high_risk_lines, CAST(r.exposure_aud AS DECIMAL(28,2)) AS exposure_aud,
       coalesce(r.unpriced_lines, 0) AS unpriced_lines, coalesce(c.active_cases, 0) AS active_cases,
       coalesce(c.recurring_lines, 0) AS recurring_lines,
       CAST(round_even(CAST(o.num AS DECIMAL(38,10)) / nullif(o.den, 0), 4) AS DECIMAL(8,4)) AS otif_rate
FROM names n LEFT JOIN at_risk r ON r.supplier_id = n.supplier_id LEFT JOIN cases c ON c.supplier_id = n.supplier_id
LEFT JOIN rates o ON o.supplier_id = n.supplier_id
