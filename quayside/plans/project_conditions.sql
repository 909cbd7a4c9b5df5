SELECT city, semana, datetime, description, icon
FROM (SELECT *, max(fetched_at) OVER (PARTITION BY city, semana) AS m FROM weather_days)
WHERE fetched_at = m
