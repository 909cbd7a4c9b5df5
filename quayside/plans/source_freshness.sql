WITH m AS (
  SELECT 'sale_export' AS source, max(extracted_at) AS max_loaded_at FROM sale_export
  UNION ALL SELECT 'patient_export', max(extracted_at) FROM patient_export
  UNION ALL SELECT 'payable_export', max(extracted_at) FROM payable_export
  UNION ALL SELECT 'weather_days', max(fetched_at) FROM weather_days
  UNION ALL SELECT 'landed_files', max(landed_at) FROM landed_files)
SELECT source, max_loaded_at, epoch_us(TIMESTAMP '2027-01-08 00:00:00' - max_loaded_at) / 3600000000.0 AS age_hours,
       CASE WHEN epoch_us(TIMESTAMP '2027-01-08 00:00:00' - max_loaded_at) / 3600000000.0 <= 192 THEN 'pass'
            WHEN epoch_us(TIMESTAMP '2027-01-08 00:00:00' - max_loaded_at) / 3600000000.0 <= 360 THEN 'warn'
            ELSE 'error' END AS status
FROM m
