WITH /*sales_lake_rows*/
SELECT client_code, min(date) AS first_visit, max(date) AS last_visit,
       count(DISTINCT date) AS n_visits, count(DISTINCT Codigo) AS n_sales,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS net_total
FROM sales_lake WHERE Situacao IS DISTINCT FROM 'Cancelada' AND client_code IS NOT NULL
GROUP BY client_code
