SELECT Liquido,
       CASE WHEN regexp_full_match(Liquido, '-?(\d+|\d{1,3}(\.\d{3})+)(,\d{1,2})?')
            THEN TRY_CAST(replace(replace(Liquido, '.', ''), ',', '.') AS DECIMAL(18,2)) END AS amount,
       regexp_full_match(Liquido, '-?(\d+|\d{1,3}(\.\d{3})+)(,\d{1,2})?') AS ok
FROM (SELECT DISTINCT Liquido FROM sale_export WHERE Liquido IS NOT NULL)
