-- Observable signal against realised adverse outcome, all four classes always present.
WITH classes(opportunity_class) AS (VALUES ('true_positive'), ('false_positive'), ('false_negative'), ('true_negative')),
c AS (
  SELECT CASE WHEN adverse_realised AND observable_source_signal THEN 'true_positive'
              WHEN observable_source_signal THEN 'false_positive'
              WHEN adverse_realised THEN 'false_negative' ELSE 'true_negative' END AS k
  FROM line_outcomes
)
SELECT opportunity_class, (SELECT count(*) FROM c WHERE c.k = classes.opportunity_class) AS line_count FROM classes
