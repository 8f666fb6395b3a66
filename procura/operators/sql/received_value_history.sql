-- Receipts and their value per month, supplier and category, each by the versions in effect when it was posted.
WITH r AS (
  SELECT DISTINCT ON (receipt_id) receipt_id, po_line_id, posted_at,
         CASE WHEN transaction_type = 'reversal' THEN -base_quantity ELSE base_quantity END AS quantity
  FROM receipt_transactions WHERE posted_at <= TIMESTAMP '2026-06-30 08:00:00' ORDER BY receipt_id
), line AS (
  SELECT r.*, l.po_id, l.product_id, l.line_value_aud, l.unit_price_aud,
         CASE WHEN l.base_quantity > 0 THEN l.base_quantity ELSE l.ordered_quantity END AS basis
  FROM r LEFT JOIN po_line_versions l ON l.po_line_id = r.po_line_id AND l.effective_at <= r.posted_at
  QUALIFY row_number() OVER (PARTITION BY r.receipt_id
    ORDER BY l.amendment_version DESC NULLS LAST, l.effective_at DESC, l.line_version_id) = 1
), ordered AS (
  SELECT line.*, h.supplier_id
  FROM line LEFT JOIN po_versions h ON h.po_id = line.po_id AND h.effective_at <= line.posted_at
  QUALIFY row_number() OVER (PARTITION BY line.receipt_id
    ORDER BY h.amendment_version DESC NULLS LAST, h.effective_at DESC, h.po_version_id) = 1
), named AS (
  SELECT ordered.*, p.category
  FROM ordered LEFT JOIN product_versions p ON p.product_id = ordered.product_id
   AND p.effective_from <= ordered.posted_at AND (p.effective_to IS NULL OR ordered.posted_at < p.effective_to)
  QUALIFY row_number() OVER (PARTITION BY ordered.receipt_id
    ORDER BY p.effective_from DESC NULLS LAST, p.product_version_id DESC) = 1
), units AS (
  -- Whole cents and quantity units, to round half-even exactly.
  SELECT *, CAST(round(line_value_aud * 100) AS HUGEINT) * CAST(round(quantity * 10000) AS HUGEINT) AS num,
         CAST(round(basis * 10000) AS HUGEINT) AS den
  FROM named
), priced AS (
  SELECT *, CAST(CASE WHEN line_value_aud IS NOT NULL AND basis > 0 THEN
                        CAST(sign(num) * (abs(num) // den
                          + CASE WHEN 2 * (abs(num) % den) > den THEN 1
                                 WHEN 2 * (abs(num) % den) = den THEN (abs(num) // den) % 2 ELSE 0 END)
                             AS DECIMAL(38,0)) / 100
                      WHEN unit_price_aud IS NOT NULL THEN round_even(unit_price_aud * quantity, 2)
                 END AS DECIMAL(18,2)) AS value
  FROM units
)
SELECT CAST(date_trunc('month', posted_at) AS DATE) AS month, supplier_id, category, count(*) AS receipt_count,
       CAST(sum(value) AS DECIMAL(28,2)) AS value_aud, count(*) FILTER (WHERE value IS NULL) AS unpriced_count
FROM priced GROUP BY ALL
