-- Latest snapshot at or before as-of per stocked product-site, stale when absent or over 26 hours old.
WITH k AS (SELECT DISTINCT product_id, site_id FROM inventory_policies),
s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, site_id
      ORDER BY snapshot_at DESC, snapshot_version DESC, snapshot_id DESC) AS rn
    FROM inventory_snapshots WHERE snapshot_at <= TIMESTAMP '2026-06-30 08:00:00') WHERE rn = 1
)
SELECT k.product_id, k.site_id, s.snapshot_at, s.available_quantity,
       (s.snapshot_at IS NULL OR s.snapshot_at < TIMESTAMP '2026-06-29 06:00:00') AS stale
FROM k LEFT JOIN s USING (product_id, site_id)
