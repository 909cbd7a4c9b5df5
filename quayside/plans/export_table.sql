WITH latest AS (
  SELECT * FROM (SELECT *, max(fetched_at) OVER (PARTITION BY city, semana) AS m FROM weather_days)
  WHERE fetched_at = m)
SELECT city, CAST(semana AS DATE) AS semana, count(DISTINCT datetime) AS n_days,
       CAST(min(CASE WHEN trim(tempmin) <> '' THEN TRY_CAST(tempmin AS DECIMAL(20,6)) END) AS DOUBLE) AS tempmin_min,
       CAST(avg(CASE WHEN trim(temp) <> '' THEN TRY_CAST(temp AS DECIMAL(20,6)) END) AS DOUBLE) AS temp_avg,
       CAST(max(CASE WHEN trim(tempmax) <> '' THEN TRY_CAST(tempmax AS DECIMAL(20,6)) END) AS DOUBLE) AS tempmax_max
FROM latest GROUP BY 1, 2
