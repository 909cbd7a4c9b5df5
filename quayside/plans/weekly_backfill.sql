WITH firsts AS (
  SELECT city, greatest(DATE '2025-01-01', added_on) AS f FROM weather_cities WHERE active),
mondays AS (
  SELECT city, CAST(f + INTERVAL ((8 - isodow(f)) % 7) DAY AS DATE) AS m0 FROM firsts),
weeks AS (
  SELECT city, CAST(unnest(generate_series(m0, DATE '2026-12-31' - INTERVAL 7 DAY, INTERVAL 7 DAY)) AS DATE) AS semana
  FROM mondays WHERE m0 <= DATE '2026-12-31' - INTERVAL 7 DAY)
SELECT city, semana, CAST(semana + INTERVAL 6 DAY AS DATE) AS window_end FROM weeks
WHERE (city, semana) NOT IN (SELECT DISTINCT city, CAST(semana AS DATE) FROM weather_days)
