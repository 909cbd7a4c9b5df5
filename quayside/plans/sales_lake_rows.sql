-- Rows of the sales lake: null tokens made null, each sale from the latest extraction holding
-- its Codigo, date from the strict day-first time, undated and unparsable rows left out.
sales_src AS (
  SELECT source_file, extracted_at, Codigo,
    CASE WHEN Dataehora IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Dataehora END AS Dataehora,
    CASE WHEN Cliente_Tutor IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Cliente_Tutor END AS Cliente_Tutor,
    CASE WHEN Cliente IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Cliente END AS Cliente,
    CASE WHEN Animal IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Animal END AS Animal,
    CASE WHEN TipodoItem IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE TipodoItem END AS TipodoItem,
    CASE WHEN Liquido IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Liquido END AS Liquido,
    CASE WHEN FormadePagamento IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE FormadePagamento END AS FormadePagamento,
    CASE WHEN Vendedor IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Vendedor END AS Vendedor,
    CASE WHEN Situacao IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE Situacao END AS Situacao
  FROM sale_export),
sales_latest AS (
  SELECT *, CASE WHEN regexp_full_match(Dataehora, '\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}')
                 THEN CAST(try_strptime(Dataehora, '%d/%m/%Y %H:%M') AS DATE) END AS date,
         CASE WHEN regexp_full_match(Liquido, '-?(\d+|\d{1,3}(\.\d{3})+)(,\d{1,2})?')
              THEN TRY_CAST(replace(replace(Liquido, '.', ''), ',', '.') AS DECIMAL(18,2)) END AS amount,
         CASE WHEN regexp_full_match(Cliente_Tutor, '\d{1,9}') THEN lpad(Cliente_Tutor, 9, '0') END AS client_code
  FROM (SELECT *, max(extracted_at) OVER (PARTITION BY Codigo) AS __latest FROM sales_src)
  WHERE extracted_at = __latest),
sales_lake AS (SELECT * FROM sales_latest WHERE date IS NOT NULL)
