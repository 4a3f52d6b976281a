SELECT camis, violation_code, count(*) AS repeats, max(inspection_date) AS last_repeat, max(inspection_date) = max(latest) AS still_found
FROM (
    SELECT DISTINCT c.camis, c.violation_code, c.inspection_date, d.latest
    FROM clean AS c
    JOIN (
        SELECT camis, inspection_date,
            lag(inspection_date) OVER (PARTITION BY camis ORDER BY inspection_date) AS previous,
            max(inspection_date) OVER (PARTITION BY camis) AS latest
        FROM (SELECT DISTINCT camis, inspection_date FROM clean WHERE camis IS NOT NULL AND inspection_date <> DATE '1900-01-01')
    ) AS d ON c.camis = d.camis AND c.inspection_date = d.inspection_date
    JOIN clean AS p ON p.camis = c.camis AND p.inspection_date = d.previous AND p.violation_code = c.violation_code
)
GROUP BY camis, violation_code
