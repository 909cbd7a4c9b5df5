WITH per AS (SELECT Codigo, extracted_at, min(Situacao) AS status FROM sale_export GROUP BY 1, 2),
pairs AS (
  SELECT Codigo, extracted_at AS from_extracted_at, status AS from_status,
         lead(extracted_at) OVER (PARTITION BY Codigo ORDER BY extracted_at) AS to_extracted_at,
         lead(status) OVER (PARTITION BY Codigo ORDER BY extracted_at) AS to_status
  FROM per)
SELECT Codigo, from_extracted_at, to_extracted_at, from_status, to_status FROM pairs
WHERE to_extracted_at IS NOT NULL AND from_status IS DISTINCT FROM to_status
