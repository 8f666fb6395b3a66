-- Order status derived from its current lines, against the stored current header status.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY po_line_id
      ORDER BY amendment_version DESC, effective_at DESC, line_version_id) AS rn FROM po_line_versions) WHERE rn = 1
), h AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY po_id
      ORDER BY amendment_version DESC, effective_at DESC, po_version_id) AS rn FROM po_versions) WHERE rn = 1
), d AS (
  SELECT po_id,
         CASE WHEN bool_or(line_status = 'open') THEN 'open'
              WHEN bool_or(line_status = 'on_hold') THEN 'on_hold'
              WHEN bool_and(line_status = 'cancelled') THEN 'cancelled'
              ELSE 'closed' END AS derived_status
  FROM l GROUP BY po_id
)
SELECT d.po_id, d.derived_status, h.order_status AS stored_status,
       coalesce(d.derived_status = h.order_status, false) AS agrees
FROM d LEFT JOIN h USING (po_id)
