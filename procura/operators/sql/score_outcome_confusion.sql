-- with: _decisions
-- Opening decisions (a basis to open) against realised adverse outcomes, all four classes always present.
, classes(opportunity_class) AS (VALUES ('true_positive'), ('false_positive'), ('false_negative'), ('true_negative')),
c AS (
  SELECT CASE WHEN o.adverse_realised AND d.opening_basis IS NOT NULL THEN 'true_positive'
              WHEN d.opening_basis IS NOT NULL THEN 'false_positive'
              WHEN o.adverse_realised THEN 'false_negative' ELSE 'true_negative' END AS k
  FROM decisions d JOIN line_outcomes o ON o.po_line_id = d.po_line_id
)
SELECT opportunity_class, (SELECT count(*) FROM c WHERE c.k = classes.opportunity_class) AS line_count FROM classes
