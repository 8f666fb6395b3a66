-- Fragment: current header supplier and residual exposure of every order line (CTE line_exposure).
WITH lx_l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY po_line_id
      ORDER BY amendment_version DESC, effective_at DESC, line_version_id) AS rn FROM po_line_versions) WHERE rn = 1
), lx_h AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY po_id
      ORDER BY amendment_version DESC, effective_at DESC, po_version_id) AS rn FROM po_versions) WHERE rn = 1
), lx_a AS (
  SELECT po_line_id, sum(x.allocated_base_quantity) AS allocated
  FROM (SELECT po_line_id, unnest(allocations) AS x
        FROM (SELECT DISTINCT ON (receipt_id) * FROM receipt_transactions ORDER BY receipt_id))
  GROUP BY po_line_id
), lx_b AS (
  SELECT l.po_line_id, l.canonical_line_key, h.supplier_id, h.supplier_name, l.line_value_aud, l.unit_price_aud,
         CASE WHEN l.base_quantity > 0 THEN l.base_quantity ELSE l.ordered_quantity END AS basis,
         CAST(greatest(0, CASE WHEN l.base_quantity > 0 THEN l.base_quantity ELSE l.ordered_quantity END
                          - coalesce(a.allocated, 0)) AS DECIMAL(28,4)) AS residual_quantity
  FROM lx_l l LEFT JOIN lx_h h ON h.po_id = l.po_id LEFT JOIN lx_a a ON a.po_line_id = l.po_line_id
), lx_e AS (
  SELECT *, CAST(round(line_value_aud * 100) AS HUGEINT) * CAST(round(residual_quantity * 10000) AS HUGEINT) AS num,
         CAST(round(basis * 10000) AS HUGEINT) AS den
  FROM lx_b
), line_exposure AS (
  SELECT po_line_id, canonical_line_key, supplier_id, supplier_name, residual_quantity,
         CAST(CASE WHEN line_value_aud IS NOT NULL AND basis > 0 THEN
                     CAST(sign(num) * (abs(num) // den
                        + CASE WHEN 2 * (abs(num) % den) > den THEN 1
                               WHEN 2 * (abs(num) % den) = den THEN (abs(num) // den) % 2 ELSE 0 END)
                          AS DECIMAL(38,0)) / 100
                   WHEN unit_price_aud IS NOT NULL THEN round_even(unit_price_aud * residual_quantity, 2)
              END AS DECIMAL(18,2)) AS residual_value_aud
  FROM lx_e
)
