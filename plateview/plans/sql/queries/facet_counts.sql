SELECT borough, cuisine, grade, CAST(sum(n) AS BIGINT) AS restaurants
FROM (
    SELECT b.used AS ub, c.used AS uc, g.used AS ug,
        CASE WHEN b.used THEN boro END AS borough, CASE WHEN c.used THEN p.cuisine END AS cuisine, CASE WHEN g.used THEN coalesce(p.grade, 'Z') END AS grade, 1 AS n
    FROM profiles AS p, (VALUES (true), (false)) AS b(used), (VALUES (true), (false)) AS c(used), (VALUES (true), (false)) AS g(used)
)
WHERE (NOT ub OR borough IS NOT NULL) AND (NOT uc OR cuisine IS NOT NULL)
GROUP BY borough, cuisine, grade
