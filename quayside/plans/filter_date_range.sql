SELECT source_file, Codigo, Dataehora, day FROM (
  SELECT source_file, Codigo, Dataehora,
         CASE WHEN regexp_full_match(Dataehora, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}')
              THEN CAST(try_strptime(Dataehora, '%d/%m/%Y %H:%M') AS DATE) END AS day
  FROM sale_export)
WHERE day BETWEEN DATE '2025-02-01' AND DATE '2025-03-31'
