SELECT TipodoItem AS value, count(*) AS n_rows FROM sale_export
WHERE TipodoItem IS NOT NULL
  AND TipodoItem NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
  AND TipodoItem NOT IN ('Serviço', 'Produto', 'Consulta', 'Vacina', 'Exame', 'Fisioterapia', 'Banho e Tosa', 'Internação', 'Cirurgia')
GROUP BY 1
