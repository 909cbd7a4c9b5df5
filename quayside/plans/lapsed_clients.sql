WITH /*sales_lake_rows*/,
summary AS (
  SELECT client_code, max(date) AS last_visit, count(DISTINCT date) AS n_visits
  FROM sales_lake WHERE Situacao IS DISTINCT FROM 'Cancelada' AND client_code IS NOT NULL
  GROUP BY client_code)
SELECT client_code, last_visit, n_visits, CAST(DATE '2026-12-31' - last_visit AS INTEGER) AS days_since
FROM summary
WHERE client_code <> '000000001' AND n_visits >= 2 AND DATE '2026-12-31' - last_visit > 180
