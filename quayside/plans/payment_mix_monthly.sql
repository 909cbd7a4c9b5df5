WITH /*sales_lake_rows*/,
per AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS month, FormadePagamento AS method,
         count(DISTINCT Codigo) AS n_sales, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS net_total
  FROM sales_lake WHERE Situacao IS DISTINCT FROM 'Cancelada' GROUP BY 1, 2)
SELECT month, method, n_sales, net_total,
       CASE WHEN sum(net_total) OVER (PARTITION BY month) <> 0
            THEN CAST(net_total AS DOUBLE) / CAST(sum(net_total) OVER (PARTITION BY month) AS DOUBLE) END AS share
FROM per
