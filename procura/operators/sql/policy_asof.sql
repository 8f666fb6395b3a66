-- Policy in force at as-of per product-site: latest start, then highest policy id.
SELECT product_id, site_id, policy_id, safety_stock_quantity, criticality
FROM (SELECT *, row_number() OVER (PARTITION BY product_id, site_id
        ORDER BY effective_from DESC, policy_id DESC) AS rn
      FROM inventory_policies
      WHERE effective_from <= TIMESTAMP '2026-06-30 08:00:00'
        AND (effective_to IS NULL OR effective_to > TIMESTAMP '2026-06-30 08:00:00'))
WHERE rn = 1
