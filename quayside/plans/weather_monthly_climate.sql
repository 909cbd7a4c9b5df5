WITH days AS (
  SELECT city, CAST(datetime AS DATE) AS day,
         CASE WHEN trim(tempmin) <> '' THEN TRY_CAST(tempmin AS DOUBLE) END AS tempmin,
         CASE WHEN trim(temp) <> '' THEN TRY_CAST(temp AS DOUBLE) END AS temp,
         CASE WHEN trim(tempmax) <> '' THEN TRY_CAST(tempmax AS DOUBLE) END AS tempmax,
         CASE WHEN trim(precip) <> '' THEN TRY_CAST(precip AS DOUBLE) END AS precip
  FROM (SELECT *, row_number() OVER (PARTITION BY city, datetime ORDER BY fetched_at DESC) AS rn
        FROM weather_days) WHERE rn = 1)
SELECT city, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n_days, avg(temp) AS temp_avg,
       min(tempmin) AS tempmin_min, max(tempmax) AS tempmax_max, sum(precip) AS precip_total,
       count(*) FILTER (WHERE precip > 0) AS rainy_days
FROM days GROUP BY 1, 2
