SELECT camis, inspection_date, inspection_type,
    first(action ORDER BY r) FILTER (WHERE action IS NOT NULL) AS action,
    first(score ORDER BY r) FILTER (WHERE score IS NOT NULL) AS score,
    first(grade ORDER BY r) FILTER (WHERE grade IS NOT NULL) AS grade,
    count(DISTINCT violation_code) AS violations,
    count(DISTINCT CASE WHEN critical_flag = 'Critical' THEN violation_code END) AS critical_violations
FROM (SELECT *, pos AS r FROM history)
WHERE camis IS NOT NULL AND inspection_date <> DATE '1900-01-01'
GROUP BY camis, inspection_date, inspection_type
