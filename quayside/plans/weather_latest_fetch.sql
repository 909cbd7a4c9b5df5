SELECT city, CAST(datetime AS DATE) AS day, CAST(semana AS DATE) AS semana, fetched_at,
       CASE WHEN trim(tempmin) <> '' THEN TRY_CAST(tempmin AS DOUBLE) END AS tempmin,
       CASE WHEN trim(temp) <> '' THEN TRY_CAST(temp AS DOUBLE) END AS temp,
       CASE WHEN trim(tempmax) <> '' THEN TRY_CAST(tempmax AS DOUBLE) END AS tempmax,
       CASE WHEN trim(precip) <> '' THEN TRY_CAST(precip AS DOUBLE) END AS precip,
       conditions
FROM (SELECT *, row_number() OVER (PARTITION BY city, datetime ORDER BY fetched_at DESC) AS rn
      FROM weather_days) WHERE rn = 1
