-- with: _risk_features
-- Lowest balance of every stocked product and site, and when it falls below safety stock and below zero.
, moves AS (
  SELECT product_id, site_id, greatest(horizon_date, DATE '2026-06-30') AS day, residual_quantity AS arriving,
         0 AS required FROM base
  UNION ALL
  SELECT product_id, site_id, required_date, 0, required_quantity FROM dem_rows WHERE required_date >= DATE '2026-06-30'
), days AS (
  SELECT product_id, site_id, DATE '2026-06-30' AS day FROM stock
  UNION SELECT product_id, site_id, day FROM moves
), balances AS (
  SELECT s.product_id, s.site_id, d.day, p.safety_stock_quantity,
         s.available_quantity + coalesce((SELECT sum(m.arriving) - sum(m.required) FROM moves m
            WHERE m.product_id = s.product_id AND m.site_id = s.site_id AND m.day <= d.day), 0) AS balance
  FROM stock s JOIN days d ON d.product_id = s.product_id AND d.site_id = s.site_id
  LEFT JOIN pol p ON p.product_id = s.product_id AND p.site_id = s.site_id
), totals AS (
  SELECT product_id, site_id, sum(arriving) AS arriving, sum(required) AS required FROM moves GROUP BY ALL
)
SELECT b.product_id, b.site_id, CAST(coalesce(any_value(t.arriving), 0) AS DECIMAL(28,4)) AS inbound_quantity,
       CAST(coalesce(any_value(t.required), 0) AS DECIMAL(28,4)) AS demand_quantity,
       CAST(min(b.balance) AS DECIMAL(28,4)) AS lowest_balance,
       first(b.day ORDER BY b.balance, b.day) FILTER (WHERE b.balance IS NOT NULL) AS lowest_date,
       min(b.day) FILTER (WHERE b.balance < b.safety_stock_quantity) AS below_safety_date,
       min(b.day) FILTER (WHERE b.balance < 0) AS stockout_date
FROM balances b LEFT JOIN totals t ON t.product_id = b.product_id AND t.site_id = b.site_id
GROUP BY b.product_id, b.site_id
