SELECT Dataehora, day, strftime(day, '%Y-%m-%d') AS day_text FROM (
  SELECT Dataehora,
         CASE WHEN regexp_full_match(Dataehora, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}')
              THEN CAST(try_strptime(Dataehora, '%d/%m/%Y %H:%M') AS DATE) END AS day
  FROM (SELECT DISTINCT Dataehora FROM sale_export))
WHERE day IS NOT NULL
