-- Equal schedule shares of each scheduled line's quantity, truncated to 4 places, the last taking the rest.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY po_line_id
      ORDER BY amendment_version DESC, effective_at DESC, line_version_id) AS rn FROM po_line_versions) WHERE rn = 1
), n AS (SELECT po_line_id, count(DISTINCT source_schedule_key) AS n FROM delivery_schedules GROUP BY po_line_id),
q AS (
  SELECT n.po_line_id, n.n, coalesce(l.base_quantity, l.ordered_quantity) AS quantity,
         -- integer division of 1/10000 units: truncation toward zero, exact
         CAST(CAST(round(coalesce(l.base_quantity, l.ordered_quantity) * 10000) AS HUGEINT) // n.n AS DECIMAL(38,0))
           / 10000 AS share
  FROM n JOIN l USING (po_line_id) WHERE n.n > 0
)
SELECT po_line_id, CAST(k AS INTEGER) AS share_number,
       CAST(CASE WHEN k < n THEN share ELSE quantity - share * (n - 1) END AS DECIMAL(18,4)) AS share_quantity
FROM q, range(1, n + 1) t(k)
