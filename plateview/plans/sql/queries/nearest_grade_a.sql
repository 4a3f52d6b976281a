SELECT camis, CAST(row_number() OVER (PARTITION BY camis ORDER BY distance_m, near_camis) AS INTEGER) AS pos, near_camis, distance_m
FROM (
    SELECT q.camis, a.camis AS near_camis,
        CAST(round(2 * 6371000 * asin(sqrt(least(1.0, pow(sin((radians(q.latitude) - radians(a.latitude)) / 2), 2)
            + cos(radians(q.latitude)) * cos(radians(a.latitude)) * pow(sin((radians(q.longitude) - radians(a.longitude)) / 2), 2))))) AS BIGINT) AS distance_m
    FROM profiles AS q
    JOIN profiles AS a ON a.cuisine = q.cuisine AND a.grade = 'A' AND q.grade IS DISTINCT FROM 'A'
    WHERE q.camis IS NOT NULL AND a.camis IS NOT NULL
        AND abs(q.latitude) <= 90 AND abs(q.longitude) <= 180 AND q.latitude <> 0 AND q.longitude <> 0
        AND abs(a.latitude) <= 90 AND abs(a.longitude) <= 180 AND a.latitude <> 0 AND a.longitude <> 0
)
QUALIFY row_number() OVER (PARTITION BY camis ORDER BY distance_m, near_camis) <= 3
