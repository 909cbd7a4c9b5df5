WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY city, datetime ORDER BY fetched_at) AS first_rn,
            row_number() OVER (PARTITION BY city, datetime ORDER BY fetched_at DESC) AS last_rn,
            count(*) OVER (PARTITION BY city, datetime) AS n_fetches
  FROM weather_days),
f AS (SELECT * FROM ranked WHERE first_rn = 1), l AS (SELECT * FROM ranked WHERE last_rn = 1)
SELECT f.city, CAST(f.datetime AS DATE) AS day, f.n_fetches,
       CASE WHEN trim(f.temp) <> '' THEN TRY_CAST(f.temp AS DOUBLE) END AS first_temp,
       CASE WHEN trim(l.temp) <> '' THEN TRY_CAST(l.temp AS DOUBLE) END AS last_temp,
       (CASE WHEN trim(l.temp) <> '' THEN TRY_CAST(l.temp AS DOUBLE) END)
         - (CASE WHEN trim(f.temp) <> '' THEN TRY_CAST(f.temp AS DOUBLE) END) AS delta_temp
FROM f JOIN l ON f.city = l.city AND f.datetime = l.datetime
WHERE f.n_fetches > 1 AND (f.tempmin IS DISTINCT FROM l.tempmin OR f.temp IS DISTINCT FROM l.temp
                           OR f.tempmax IS DISTINCT FROM l.tempmax)
