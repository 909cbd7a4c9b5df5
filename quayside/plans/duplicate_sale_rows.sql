SELECT *, count(*) AS n_copies FROM sale_export GROUP BY ALL HAVING count(*) > 1
