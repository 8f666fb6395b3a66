-- AUD value of each line's outstanding quantity: pro-rata of the line value, else price x residual, else NULL.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY po_line_id
      ORDER BY amendment_version DESC, effective_at DESC, line_version_id) AS rn FROM po_line_versions) WHERE rn = 1
), r AS (SELECT DISTINCT ON (receipt_id) * FROM receipt_transactions ORDER BY receipt_id),
a AS (
  SELECT po_line_id, sum(x.allocated_base_quantity) AS allocated
  FROM (SELECT po_line_id, unnest(allocations) AS x FROM r) GROUP BY po_line_id
), b AS (
  SELECT l.po_line_id, l.line_value_aud, l.unit_price_aud,
         CASE WHEN l.base_quantity > 0 THEN l.base_quantity ELSE l.ordered_quantity END AS basis,
         CAST(greatest(0, CASE WHEN l.base_quantity > 0 THEN l.base_quantity ELSE l.ordered_quantity END
                          - coalesce(a.allocated, 0)) AS DECIMAL(28,4)) AS residual_quantity
  FROM l LEFT JOIN a USING (po_line_id)
)
-- Exact half-even rounding of value x residual / basis: integer cents and quantity units, rounded by hand.
, e AS (
  SELECT *, CAST(round(line_value_aud * 100) AS HUGEINT) * CAST(round(residual_quantity * 10000) AS HUGEINT) AS num,
         CAST(round(basis * 10000) AS HUGEINT) AS den
  FROM b
), q AS (SELECT *, sign(num) AS sg, abs(num) // den AS qq, abs(num) % den AS rr
          FROM e WHERE line_value_aud IS NOT NULL AND basis > 0)
SELECT b.po_line_id, b.residual_quantity,
       CAST(CASE WHEN b.line_value_aud IS NOT NULL AND b.basis > 0
                   THEN CAST(q.sg * (q.qq + CASE WHEN 2 * q.rr > q.den THEN 1
                                                 WHEN 2 * q.rr = q.den THEN q.qq % 2 ELSE 0 END) AS DECIMAL(38,0)) / 100
                 WHEN b.unit_price_aud IS NOT NULL THEN round_even(b.unit_price_aud * b.residual_quantity, 2)
            END AS DECIMAL(18,2)) AS residual_value_aud
FROM b LEFT JOIN q USING (po_line_id)
