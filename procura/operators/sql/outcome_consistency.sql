-- Lines whose hidden outcome label is missing or disagrees with the line and its later receipts.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY po_line_id
      ORDER BY amendment_version DESC, effective_at DESC, line_version_id) AS rn FROM po_line_versions) WHERE rn = 1
), f AS (
  SELECT DISTINCT po_line_id FROM receipt_transactions WHERE posted_at > TIMESTAMP '2026-06-30 08:00:00'
), d AS (
  SELECT l.po_line_id,
         CASE WHEN o.po_line_id IS NULL THEN 'MISSING_OUTCOME'
              WHEN l.line_status NOT IN ('open', 'on_hold') AND f.po_line_id IS NOT NULL
                THEN 'FUTURE_RECEIPT_ON_CLOSED_LINE'
              WHEN o.adverse_realised AND NOT o.material_late AND NOT o.attributed_stockout THEN 'ADVERSE_WITHOUT_CAUSE'
              WHEN o.material_late AND o.days_late IS NULL THEN 'LATE_WITHOUT_DAYS' END AS defect
  FROM l LEFT JOIN line_outcomes o ON o.po_line_id = l.po_line_id LEFT JOIN f ON f.po_line_id = l.po_line_id
)
SELECT po_line_id, defect FROM d WHERE defect IS NOT NULL
