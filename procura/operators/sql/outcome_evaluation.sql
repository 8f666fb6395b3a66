-- with: _risk_rules
-- Lines of each severity band and triggered rule, and how many of them went wrong.
, happened AS (
  SELECT po_line_id, bool_or(adverse_realised) AS adverse, bool_or(material_late) AS late,
         bool_or(attributed_stockout) AS stockout
  FROM line_outcomes GROUP BY po_line_id
), groups(dimension, value) AS (
  VALUES ('band', 'monitor'), ('band', 'medium'), ('band', 'high'), ('band', 'critical'),
         ('rule', 'RPR-DLY-01'), ('rule', 'RPR-DLY-02'), ('rule', 'RPR-DLY-03'), ('rule', 'RPR-INV-01'),
         ('rule', 'RPR-INV-02'), ('rule', 'RPR-VIS-01'), ('rule', 'RPR-DAT-01'), ('rule', 'RPR-SUP-01'),
         ('rule', 'RPR-SUP-02'), ('rule', 'RPR-CON-01'), ('rule', 'RPR-CON-02'), ('rule', 'RPR-MIT-01')
), members AS (
  SELECT 'band' AS dimension, CASE WHEN score < 30 THEN 'monitor' WHEN score < 50 THEN 'medium'
         WHEN score < 70 THEN 'high' ELSE 'critical' END AS value, o.*
  FROM scored s JOIN happened o ON o.po_line_id = s.po_line_id
  UNION ALL
  SELECT 'rule', r.component_code, o.* FROM rules r JOIN happened o ON o.po_line_id = r.po_line_id
  WHERE r.status = 'triggered'
), counted AS (
  SELECT g.dimension, g.value, count(m.po_line_id) AS line_count, count(*) FILTER (WHERE m.adverse) AS adverse_count,
         count(*) FILTER (WHERE m.late) AS late_count, count(*) FILTER (WHERE m.stockout) AS stockout_count
  FROM groups g LEFT JOIN members m ON m.dimension = g.dimension AND m.value = g.value GROUP BY g.dimension, g.value
)
SELECT *, adverse_count / nullif(line_count, 0) AS adverse_rate,
       adverse_count / nullif((SELECT count(*) FROM scored s JOIN happened o ON o.po_line_id = s.po_line_id
                               WHERE o.adverse), 0) AS adverse_share
FROM counted
