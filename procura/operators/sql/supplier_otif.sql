-- OTIF per supplier and site 1-5 over windows wholly inside the 365 days before 2026-06-30.
WITH sites AS (SELECT unnest([1, 2, 3, 4, 5]) AS site),
w AS (
  SELECT p.supplier_id, s.site, p.numerator_count, p.denominator_count
  FROM supplier_performance p JOIN sites s ON p.site_id IS NULL OR p.site_id = s.site
  WHERE p.window_start >= DATE '2026-06-30' - INTERVAL 365 DAY AND p.window_end <= DATE '2026-06-30'
)
SELECT supplier_id, site AS site_id,
       CAST(round_even(CAST(sum(numerator_count) AS DECIMAL(38,10)) / sum(denominator_count), 4) AS DECIMAL(8,4))
         AS otif_rate,
       CAST(sum(denominator_count) AS BIGINT) AS observation_count
FROM w GROUP BY supplier_id, site HAVING sum(denominator_count) > 0
