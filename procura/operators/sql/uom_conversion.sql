-- Base quantity of every line version from the pack factor of the product version in force at its effective_at.
WITH pv AS (
  SELECT l.line_version_id, p.pack_uom, p.base_uom, p.pack_factor,
         row_number() OVER (PARTITION BY l.line_version_id
           ORDER BY p.effective_from DESC, p.product_version_id DESC) AS rn
  FROM po_line_versions l JOIN product_versions p ON p.product_id = l.product_id
   AND p.effective_from <= l.effective_at AND (p.effective_to IS NULL OR l.effective_at < p.effective_to)
), f AS (
  SELECT l.line_version_id, l.ordered_quantity, l.base_quantity,
         CASE WHEN upper(trim(l.order_uom)) = upper(trim(pv.pack_uom)) THEN pv.pack_factor
              WHEN upper(trim(l.order_uom)) = upper(trim(pv.base_uom)) THEN CAST(1 AS DECIMAL(18,8)) END AS factor
  FROM po_line_versions l LEFT JOIN pv ON pv.line_version_id = l.line_version_id AND pv.rn = 1
)
SELECT line_version_id, CAST(factor AS DECIMAL(18,8)) AS factor,
       CAST(ordered_quantity AS DECIMAL(38,4)) * CAST(factor AS DECIMAL(38,8)) AS expected_base_quantity, base_quantity,
       CASE WHEN factor IS NULL OR base_quantity IS NULL THEN NULL
            ELSE CAST(ordered_quantity AS DECIMAL(38,4)) * CAST(factor AS DECIMAL(38,8)) = base_quantity END
         AS base_ok
FROM f
