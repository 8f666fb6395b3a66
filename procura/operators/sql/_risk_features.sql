-- Fragment: the scoring input of every open line with outstanding quantity, at 2026-06-30 08:00 UTC.
-- Defines the CTE feat, one row per candidate line.
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY po_line_id
      ORDER BY amendment_version DESC, effective_at DESC, line_version_id) AS rn FROM po_line_versions) WHERE rn = 1
), h AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY po_id
      ORDER BY amendment_version DESC, effective_at DESC, po_version_id) AS rn FROM po_versions) WHERE rn = 1
), cand AS (
  SELECT l.*, h.supplier_id, h.order_date, h.order_status FROM l JOIN h ON h.po_id = l.po_id
  WHERE l.line_status IN ('open', 'on_hold') AND h.order_status IN ('open', 'on_hold')
), alloc AS (
  SELECT po_line_id, sum(x.allocated_base_quantity) AS allocated
  FROM (SELECT po_line_id, unnest(allocations) AS x
        FROM (SELECT DISTINCT ON (receipt_id) * FROM receipt_transactions ORDER BY receipt_id))
  GROUP BY po_line_id
), res AS (
  SELECT c.*, CASE WHEN c.base_quantity > 0 THEN c.base_quantity ELSE c.ordered_quantity END AS basis,
         greatest(0, CASE WHEN c.base_quantity > 0 THEN c.base_quantity ELSE c.ordered_quantity END
                     - coalesce(a.allocated, 0)) AS residual_quantity
  FROM cand c LEFT JOIN alloc a USING (po_line_id)
), val AS (
  SELECT r.*, CAST(round(r.line_value_aud * 100) AS HUGEINT) * CAST(round(r.residual_quantity * 10000) AS HUGEINT)
           AS num, CAST(round(r.basis * 10000) AS HUGEINT) AS den
  FROM res r WHERE r.residual_quantity > 0
), exposure AS (
  SELECT v.*,
         CAST(CASE WHEN v.line_value_aud IS NOT NULL AND v.basis > 0 THEN
                     CAST(sign(v.num) * (abs(v.num) // v.den
                        + CASE WHEN 2 * (abs(v.num) % v.den) > v.den THEN 1
                               WHEN 2 * (abs(v.num) % v.den) = v.den THEN (abs(v.num) // v.den) % 2 ELSE 0 END)
                          AS DECIMAL(38,0)) / 100
                   WHEN v.unit_price_aud IS NOT NULL THEN round_even(v.unit_price_aud * v.residual_quantity, 2)
              END AS DECIMAL(18,2)) AS residual_value_aud
  FROM val v
), sched AS (
  SELECT po_line_id, min(expected_date) AS expected_receipt_date, max(confirmed_date) AS latest_confirmed
  FROM delivery_schedules GROUP BY po_line_id
), commit_dates AS (
  SELECT po_line_id, max(x.committed_date) AS latest_committed
  FROM (SELECT po_line_id, unnest(commitments) AS x FROM delivery_schedules) GROUP BY po_line_id
), base AS (
  SELECT e.*, s.expected_receipt_date, coalesce(s.latest_confirmed, cd.latest_committed) AS confirmed_date,
         coalesce(s.expected_receipt_date, e.need_date) AS horizon_date
  FROM exposure e LEFT JOIN sched s USING (po_line_id) LEFT JOIN commit_dates cd USING (po_line_id)
), inv AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, site_id
      ORDER BY snapshot_at DESC, snapshot_version DESC, snapshot_id DESC) AS rn
    FROM inventory_snapshots WHERE snapshot_at <= TIMESTAMP '2026-06-30 08:00:00') WHERE rn = 1
), stock AS (
  SELECT k.product_id, k.site_id, i.available_quantity,
         (i.snapshot_at IS NULL OR i.snapshot_at < TIMESTAMP '2026-06-29 06:00:00') AS stale
  FROM (SELECT DISTINCT product_id, site_id FROM inventory_policies) k LEFT JOIN inv i USING (product_id, site_id)
), pol AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY product_id, site_id
        ORDER BY effective_from DESC, policy_id DESC) AS rn
      FROM inventory_policies WHERE effective_from <= TIMESTAMP '2026-06-30 08:00:00'
        AND (effective_to IS NULL OR effective_to > TIMESTAMP '2026-06-30 08:00:00')) WHERE rn = 1
), dem_rows AS (SELECT DISTINCT ON (requirement_id) * FROM demand_requirements ORDER BY requirement_id),
dem AS (
  SELECT b.po_line_id,
         coalesce((SELECT sum(d.required_quantity) FROM dem_rows d
                   WHERE d.product_id = b.product_id AND d.site_id = b.site_id
                     AND d.required_date >= DATE '2026-06-30' AND d.required_date <= b.horizon_date), 0) AS demand,
         NOT EXISTS (SELECT 1 FROM dem_rows d WHERE d.product_id = b.product_id AND d.site_id = b.site_id)
           AS demand_unavailable
  FROM base b
), perf AS (
  SELECT p.supplier_id, s.site, p.numerator_count AS num, p.denominator_count AS den,
         (p.window_start >= DATE '2026-06-30' - INTERVAL 365 DAY AND p.window_end <= DATE '2026-06-30') AS year,
         (p.window_start >= DATE '2026-06-30' - INTERVAL 90 DAY AND p.window_end <= DATE '2026-06-30') AS recent,
         (p.window_start >= DATE '2026-06-30' - INTERVAL 365 DAY
            AND p.window_end <= DATE '2026-06-30' - INTERVAL 91 DAY) AS prior
  FROM supplier_performance p JOIN (SELECT unnest([1, 2, 3, 4, 5]) AS site) s
    ON p.site_id IS NULL OR p.site_id = s.site
), otif AS (
  SELECT supplier_id, site AS site_id,
         sum(CASE WHEN year THEN num ELSE 0 END) AS yn, sum(CASE WHEN year THEN den ELSE 0 END) AS yd,
         sum(CASE WHEN recent THEN num ELSE 0 END) AS rn, sum(CASE WHEN recent THEN den ELSE 0 END) AS rd,
         sum(CASE WHEN prior THEN num ELSE 0 END) AS pn, sum(CASE WHEN prior THEN den ELSE 0 END) AS pd
  FROM perf GROUP BY supplier_id, site
), feat AS (
  SELECT b.po_line_id, b.site_id, b.supplier_id, b.product_id, b.need_date, b.order_date, b.residual_quantity,
         b.residual_value_aud, b.expected_receipt_date, b.confirmed_date, DATE '2026-06-30' AS as_of_date,
         st.available_quantity, coalesce(st.stale, true) AS stale, p.safety_stock_quantity, p.criticality,
         d.demand, d.demand_unavailable,
         CASE WHEN o.yd > 0 THEN round_even(CAST(o.yn AS DECIMAL(38,10)) / o.yd, 4) END AS otif_rate,
         CASE WHEN o.yd > 0 THEN o.yd END AS otif_count,
         CASE WHEN o.rd > 0 THEN round_even(CAST(o.rn AS DECIMAL(38,10)) / o.rd, 4) END AS recent_rate,
         CASE WHEN o.rd > 0 THEN o.rd END AS recent_count,
         CASE WHEN o.pd > 0 THEN round_even(CAST(o.pn AS DECIMAL(38,10)) / o.pd, 4) END AS prior_rate,
         CASE WHEN o.pd > 0 THEN o.pd END AS prior_count,
         (st.available_quantity IS NULL OR p.safety_stock_quantity IS NULL OR coalesce(st.stale, true)
          OR d.demand_unavailable) AS inv_missing,
         st.available_quantity - p.safety_stock_quantity - d.demand AS pab
  FROM base b
  LEFT JOIN stock st ON st.product_id = b.product_id AND st.site_id = b.site_id
  LEFT JOIN pol p ON p.product_id = b.product_id AND p.site_id = b.site_id
  LEFT JOIN dem d ON d.po_line_id = b.po_line_id
  LEFT JOIN otif o ON o.supplier_id = b.supplier_id AND o.site_id = b.site_id
)
