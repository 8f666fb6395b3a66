-- Line versions with a negative amount, or a value more than a cent off quantity x price (half-even).
WITH v AS (
  SELECT line_version_id, unit_price_aud, line_value_aud,
         CAST(round_even(ordered_quantity * unit_price_aud, 2) AS DECIMAL(18,2)) AS expected_value
  FROM po_line_versions
)
SELECT line_version_id,
       CASE WHEN unit_price_aud < 0 OR line_value_aud < 0 THEN 'NEGATIVE_MONETARY_VALUE'
            ELSE 'LINE_VALUE_MISMATCH' END AS defect,
       expected_value, line_value_aud
FROM v
WHERE unit_price_aud < 0 OR line_value_aud < 0
   OR (unit_price_aud IS NOT NULL AND line_value_aud IS NOT NULL AND abs(expected_value - line_value_aud) > 0.01)
