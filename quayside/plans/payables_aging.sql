WITH docs AS (
  SELECT * FROM (SELECT *, max(extracted_at) OVER (PARTITION BY Nodoc) AS m FROM payable_export)
  WHERE extracted_at = m AND Situacao IN ('Em aberto', 'Vencido')),
aged AS (
  SELECT *, DATE '2026-12-31' - CASE WHEN regexp_full_match(Vencimento, '\d{1,2}/\d{1,2}/\d{4}')
                                     THEN CAST(try_strptime(Vencimento, '%d/%m/%Y') AS DATE) END AS days,
         CASE WHEN regexp_full_match(Valor, '-?(\d+|\d{1,3}(\.\d{3})+)(,\d{1,2})?')
              THEN TRY_CAST(replace(replace(Valor, '.', ''), ',', '.') AS DECIMAL(18,2)) END AS amount
  FROM docs)
SELECT CASE WHEN days IS NULL THEN 'unknown' WHEN days <= 0 THEN 'not_due' WHEN days <= 30 THEN '1-30'
            WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90' ELSE 'over_90' END AS bucket,
       count(*) AS n_docs, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS total
FROM aged GROUP BY 1
