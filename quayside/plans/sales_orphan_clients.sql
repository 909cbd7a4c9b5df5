WITH /*sales_lake_rows*/,
parents AS (SELECT DISTINCT lpad(Cliente_Codigo, 9, '0') AS client_code FROM patient_export
            WHERE regexp_full_match(Cliente_Codigo, '\d{1,9}'))
SELECT client_code, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
FROM sales_lake WHERE client_code IS NOT NULL AND client_code NOT IN (SELECT client_code FROM parents)
GROUP BY client_code
