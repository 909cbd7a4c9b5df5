SELECT Cliente_Tutor AS value, count(*) AS n_rows FROM sale_export
WHERE Cliente_Tutor IS NOT NULL
  AND Cliente_Tutor NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
  AND Cliente_Tutor NOT IN (SELECT Cliente_Codigo FROM patient_export WHERE Cliente_Codigo IS NOT NULL)
GROUP BY 1
