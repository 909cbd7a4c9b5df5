WITH /*sales_lake_rows*/
SELECT date, count(*) AS n_rows, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS total
FROM sales_lake GROUP BY date
