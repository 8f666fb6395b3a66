-- Current master record per product: an open-ended version first, then the latest start, then highest id.
SELECT product_id, product_version_id, sku, description, category, base_uom
FROM (SELECT *, row_number() OVER (PARTITION BY product_id
        ORDER BY (effective_to IS NULL) DESC, effective_from DESC, product_version_id DESC) AS rn
      FROM product_versions)
WHERE rn = 1
