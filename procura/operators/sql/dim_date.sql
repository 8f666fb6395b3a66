-- Calendar from 30 days before the earliest to 365 days after the latest business date.
WITH d AS (
  SELECT order_date AS x FROM po_versions
  UNION ALL SELECT need_date FROM po_line_versions
  UNION ALL SELECT requested_date FROM po_line_versions
  UNION ALL SELECT requested_date FROM delivery_schedules
  UNION ALL SELECT confirmed_date FROM delivery_schedules
  UNION ALL SELECT expected_date FROM delivery_schedules
  UNION ALL SELECT required_date FROM demand_requirements
), span AS (SELECT min(x) - INTERVAL 30 DAY AS lo, max(x) + INTERVAL 365 DAY AS hi FROM d),
days AS (SELECT CAST(g AS DATE) AS calendar_date FROM span, generate_series(lo, hi, INTERVAL 1 DAY) t(g))
SELECT CAST(strftime(calendar_date, '%Y%m%d') AS INTEGER) AS date_key, calendar_date,
       CAST(year(calendar_date) AS INTEGER) AS year, CAST(quarter(calendar_date) AS INTEGER) AS quarter,
       CAST(month(calendar_date) AS INTEGER) AS month, strftime(calendar_date, '%B') AS month_name,
       CAST(calendar_date - CAST(isodow(calendar_date) - 1 AS INTEGER) AS DATE) AS week_start,
       CAST(isodow(calendar_date) AS INTEGER) AS iso_weekday
FROM days
