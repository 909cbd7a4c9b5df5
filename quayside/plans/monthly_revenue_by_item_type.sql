WITH /*sales_lake_rows*/
SELECT CAST(date_trunc('month', date) AS DATE) AS month, lower(trim(TipodoItem, ' ')) AS item_type,
       count(*) AS n_lines, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS net_total
FROM sales_lake WHERE Situacao IS DISTINCT FROM 'Cancelada'
GROUP BY 1, 2
