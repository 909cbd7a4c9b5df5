SELECT Dataehora, ts, ts IS NOT NULL AS ok FROM (
  SELECT Dataehora,
         CASE WHEN regexp_full_match(Dataehora, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}')
              THEN try_strptime(Dataehora, '%d/%m/%Y %H:%M') END AS ts
  FROM (SELECT DISTINCT Dataehora FROM sale_export WHERE Dataehora IS NOT NULL
        AND Dataehora NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')))
