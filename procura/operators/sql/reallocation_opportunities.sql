-- Product-sites with no available stock while another site of the product has some.
WITH s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, site_id
      ORDER BY snapshot_at DESC, snapshot_version DESC, snapshot_id DESC) AS rn
    FROM inventory_snapshots WHERE snapshot_at <= TIMESTAMP '2026-06-30 08:00:00') WHERE rn = 1
)
SELECT a.product_id, a.site_id, count(*) AS donor_sites,
       CAST(sum(b.available_quantity) AS DECIMAL(28,4)) AS spare_quantity
FROM s a JOIN s b ON b.product_id = a.product_id AND b.site_id <> a.site_id AND b.available_quantity > 0
WHERE a.available_quantity <= 0
GROUP BY a.product_id, a.site_id
