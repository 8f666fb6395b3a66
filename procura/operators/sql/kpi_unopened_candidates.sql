-- with: _decisions
-- Candidates that should open a case and have none, by band and confidence.
, opened AS (SELECT DISTINCT po_line_id, site_id FROM case_commands WHERE command = 'open')
SELECT d.band, d.confidence, count(*) AS candidate_count
FROM decisions d LEFT JOIN opened o ON o.po_line_id = d.po_line_id AND o.site_id = d.site_id
WHERE d.opening_basis IS NOT NULL AND o.po_line_id IS NULL
GROUP BY d.band, d.confidence
