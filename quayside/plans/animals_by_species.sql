WITH snap AS (
  SELECT CASE WHEN Especie IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Especie END AS Especie,
         CASE WHEN Animal_Codigo IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Animal_Codigo END AS Animal_Codigo,
         Cliente_Codigo
  FROM patient_export WHERE extracted_at = (SELECT max(extracted_at) FROM patient_export))
SELECT Especie, count(DISTINCT Animal_Codigo) AS n_animals, count(DISTINCT Cliente_Codigo) AS n_clients
FROM snap GROUP BY 1
