SELECT n.code, n.name, count(p.present) AS restaurants,
    count(*) FILTER (WHERE p.grade = 'A') AS grade_a, count(*) FILTER (WHERE p.grade = 'B') AS grade_b, count(*) FILTER (WHERE p.grade = 'C') AS grade_c,
    count(p.present) FILTER (WHERE p.grade IS NULL OR p.grade NOT IN ('A', 'B', 'C')) AS pending,
    count(*) FILTER (WHERE p.grade = 'A') / nullif(count(p.present), 0) AS a_share, avg(p.latest_score) AS mean_score
FROM (SELECT DISTINCT code, name FROM neighborhoods) AS n
FULL JOIN (SELECT *, 1 AS present FROM profiles) AS p ON upper(n.code) = upper(p.nta)
GROUP BY n.code, n.name
