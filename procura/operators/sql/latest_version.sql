-- Current version of every order line and order header: highest amendment, latest effective_at, lowest id.
SELECT 'line' AS entity, po_line_id AS entity_id, line_version_id AS version_id, amendment_version,
       line_status AS status
FROM (SELECT *, row_number() OVER (PARTITION BY po_line_id
        ORDER BY amendment_version DESC, effective_at DESC, line_version_id) AS rn FROM po_line_versions)
WHERE rn = 1
UNION ALL
SELECT 'order', po_id, po_version_id, amendment_version, order_status
FROM (SELECT *, row_number() OVER (PARTITION BY po_id
        ORDER BY amendment_version DESC, effective_at DESC, po_version_id) AS rn FROM po_versions)
WHERE rn = 1
