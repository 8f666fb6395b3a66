-- Pairs of versions of one key whose half-open validity intervals share an instant.
WITH p AS (
  SELECT 'product_versions' AS table_name, product_id AS k1, 0 AS k2, product_version_id AS id,
         effective_from AS f, coalesce(effective_to, TIMESTAMP '9999-12-31') AS t FROM product_versions
  UNION ALL
  SELECT 'inventory_policies', product_id, site_id, policy_id, effective_from,
         coalesce(effective_to, TIMESTAMP '9999-12-31') FROM inventory_policies
)
SELECT a.table_name, a.id AS first_id, b.id AS second_id
FROM p a JOIN p b ON a.table_name = b.table_name AND a.k1 = b.k1 AND a.k2 = b.k2 AND a.id < b.id
WHERE a.f < b.t AND b.f < a.t
