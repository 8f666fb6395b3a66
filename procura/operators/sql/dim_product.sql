-- Every product known from versions or order lines, with its current version's attributes.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id
        ORDER BY (effective_to IS NULL) DESC, effective_from DESC, product_version_id DESC) AS rn
      FROM product_versions) WHERE rn = 1
), ids AS (SELECT product_id FROM product_versions UNION SELECT product_id FROM po_line_versions)
SELECT i.product_id, c.sku, c.description, c.category, c.base_uom,
       coalesce((SELECT bool_or(p.effective_to IS NULL) FROM product_versions p WHERE p.product_id = i.product_id),
                false) AS has_current_version
FROM ids i LEFT JOIN cur c USING (product_id)
