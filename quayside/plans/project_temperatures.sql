SELECT city, semana, datetime, tempmin, temp, tempmax
FROM (SELECT *, max(fetched_at) OVER (PARTITION BY city, semana) AS m FROM weather_days)
WHERE fetched_at = m
