SELECT city, datetime, count(*) AS n_rows FROM weather_days
WHERE city IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
