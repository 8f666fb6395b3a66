-- with: _decisions
-- One reporting row per candidate with score, band and opened, not-opened and missing-signal flags.
, opened AS (SELECT DISTINCT po_line_id, site_id FROM case_commands WHERE command = 'open')
SELECT d.po_line_id, d.supplier_id, d.product_id, d.site_id, d.score, d.band, d.confidence, d.disposition,
       o.po_line_id IS NOT NULL AS is_opened_or_linked,
       d.opening_basis IS NOT NULL AND o.po_line_id IS NULL AS is_not_opened,
       d.missing > 0 AS has_missing_signal
FROM decisions d LEFT JOIN opened o ON o.po_line_id = d.po_line_id AND o.site_id = d.site_id
