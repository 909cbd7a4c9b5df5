SELECT city, semana, window_end,
       'http://feed.test/timeline/' || city || '/' || strftime(semana, '%Y-%m-%d') || '/' || strftime(window_end, '%Y-%m-%d')
       || '?unitGroup=metric&include=days&key={key}&contentType=csv' AS url
FROM (SELECT DISTINCT city, CAST(semana AS DATE) AS semana, CAST(CAST(semana AS DATE) + INTERVAL 6 DAY AS DATE) AS window_end
      FROM weather_days)
