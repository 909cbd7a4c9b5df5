WITH pairs AS (
  SELECT Nodoc, extracted_at AS from_extracted_at, Situacao AS from_status,
         lead(extracted_at) OVER (PARTITION BY Nodoc ORDER BY extracted_at) AS to_extracted_at,
         lead(Situacao) OVER (PARTITION BY Nodoc ORDER BY extracted_at) AS to_status
  FROM payable_export)
SELECT * FROM pairs WHERE to_extracted_at IS NOT NULL AND from_status IS DISTINCT FROM to_status
