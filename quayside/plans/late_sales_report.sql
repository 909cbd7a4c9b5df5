WITH per AS (
  SELECT Codigo,
         min(CASE WHEN regexp_full_match(Dataehora, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}')
                  THEN try_strptime(Dataehora, '%d/%m/%Y %H:%M') END) AS sale_time,
         min(extracted_at) AS first_extracted_at
  FROM sale_export GROUP BY Codigo)
SELECT Codigo, sale_time, first_extracted_at,
       CAST(floor(epoch_us(first_extracted_at - sale_time) / 86400000000.0) AS INTEGER) AS days_late
FROM per WHERE sale_time IS NOT NULL AND first_extracted_at - sale_time > INTERVAL 8 DAY
