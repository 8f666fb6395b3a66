-- Recent (last 90 days) and prior (365 to 91 days back) OTIF per supplier and site 1-5.
WITH sites AS (SELECT unnest([1, 2, 3, 4, 5]) AS site),
w AS (
  SELECT p.supplier_id, s.site, p.numerator_count AS num, p.denominator_count AS den,
         (p.window_start >= DATE '2026-06-30' - INTERVAL 90 DAY AND p.window_end <= DATE '2026-06-30') AS recent,
         (p.window_start >= DATE '2026-06-30' - INTERVAL 365 DAY
            AND p.window_end <= DATE '2026-06-30' - INTERVAL 91 DAY) AS prior
  FROM supplier_performance p JOIN sites s ON p.site_id IS NULL OR p.site_id = s.site
), g AS (
  SELECT supplier_id, site,
         sum(CASE WHEN recent THEN num ELSE 0 END) AS rn, sum(CASE WHEN recent THEN den ELSE 0 END) AS rd,
         sum(CASE WHEN prior THEN num ELSE 0 END) AS pn, sum(CASE WHEN prior THEN den ELSE 0 END) AS pd
  FROM w GROUP BY supplier_id, site
)
SELECT supplier_id, site AS site_id,
       CASE WHEN rd > 0 THEN CAST(round_even(CAST(rn AS DECIMAL(38,10)) / rd, 4) AS DECIMAL(8,4)) END
         AS recent_otif_rate,
       CASE WHEN rd > 0 THEN CAST(rd AS BIGINT) END AS recent_count,
       CASE WHEN pd > 0 THEN CAST(round_even(CAST(pn AS DECIMAL(38,10)) / pd, 4) AS DECIMAL(8,4)) END
         AS prior_otif_rate,
       CASE WHEN pd > 0 THEN CAST(pd AS BIGINT) END AS prior_count
FROM g WHERE rd > 0 OR pd > 0
