-- Lines whose current line version and current header version are both open or on hold.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY po_line_id
      ORDER BY amendment_version DESC, effective_at DESC, line_version_id) AS rn FROM po_line_versions) WHERE rn = 1
), h AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY po_id
      ORDER BY amendment_version DESC, effective_at DESC, po_version_id) AS rn FROM po_versions) WHERE rn = 1
)
SELECT l.po_line_id, l.po_id, l.line_version_id, h.supplier_id, l.product_id, l.site_id, l.line_status,
       h.order_status, l.need_date, h.order_date
FROM l JOIN h ON h.po_id = l.po_id
WHERE l.line_status IN ('open', 'on_hold') AND h.order_status IN ('open', 'on_hold')
