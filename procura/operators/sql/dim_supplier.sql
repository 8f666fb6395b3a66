-- Suppliers with code and trimmed name from their latest header version, and orders whose current header names them.
WITH rep AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY effective_at DESC, po_version_id DESC)
                 AS rn FROM po_versions) WHERE rn = 1
), h AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY po_id
      ORDER BY amendment_version DESC, effective_at DESC, po_version_id) AS rn FROM po_versions) WHERE rn = 1
)
SELECT r.supplier_id, r.supplier_code, regexp_replace(r.supplier_name, '^\s+|\s+$', '', 'g') AS supplier_name,
       (SELECT count(DISTINCT h.po_id) FROM h WHERE h.supplier_id = r.supplier_id) AS order_count
FROM rep r
