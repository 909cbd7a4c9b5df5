WITH /*sales_lake_rows*/,
per AS (
  SELECT client_code, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS net_total
  FROM sales_lake
  WHERE Situacao IS DISTINCT FROM 'Cancelada' AND client_code IS NOT NULL AND client_code <> '000000001'
  GROUP BY client_code)
SELECT CAST(row_number() OVER (ORDER BY net_total DESC, client_code) AS INTEGER) AS rank, client_code, net_total
FROM per ORDER BY net_total DESC, client_code LIMIT 20
