SELECT camis, inspection_date AS valid_from, lead(inspection_date) OVER (PARTITION BY camis ORDER BY inspection_date) AS valid_to, grade
FROM (
    SELECT *, lag(grade) OVER (PARTITION BY camis ORDER BY inspection_date) AS before
    FROM (
        SELECT camis, inspection_date, first(grade ORDER BY pos) AS grade
        FROM history WHERE camis IS NOT NULL AND grade IS NOT NULL AND inspection_date > DATE '1900-01-01'
        GROUP BY camis, inspection_date
    )
)
WHERE grade IS DISTINCT FROM before
