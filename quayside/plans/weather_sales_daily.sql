WITH /*sales_lake_rows*/,
sales AS (
  SELECT date, count(DISTINCT CASE WHEN Situacao IS DISTINCT FROM 'Cancelada' THEN Codigo END) AS n_sales,
         CAST(coalesce(sum(CASE WHEN Situacao IS DISTINCT FROM 'Cancelada' THEN amount END), 0) AS DECIMAL(18,2)) AS net_total
  FROM sales_lake GROUP BY date),
wx AS (
  SELECT CAST(datetime AS DATE) AS date,
         CASE WHEN trim(temp) <> '' THEN TRY_CAST(temp AS DOUBLE) END AS temp,
         CASE WHEN trim(precip) <> '' THEN TRY_CAST(precip AS DOUBLE) END AS precip
  FROM (SELECT *, row_number() OVER (PARTITION BY city, datetime ORDER BY fetched_at DESC) AS rn
        FROM weather_days WHERE city = 'Assis') WHERE rn = 1)
SELECT s.date, n_sales, net_total, temp, precip FROM sales s LEFT JOIN wx ON s.date = wx.date
