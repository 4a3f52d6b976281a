SELECT zoom,
    CAST(floor(pow(2, zoom) * (lng + 180) / 360) AS INTEGER) AS x,
    CAST(floor(pow(2, zoom) * (1 - ln(tan(radians(lat)) + 1 / cos(radians(lat))) / pi()) / 2) AS INTEGER) AS y,
    count(*) AS restaurants,
    count(*) FILTER (WHERE g = 'A') AS grade_a, count(*) FILTER (WHERE g = 'B') AS grade_b, count(*) FILTER (WHERE g = 'C') AS grade_c,
    count(*) FILTER (WHERE g IS NULL OR g NOT IN ('A', 'B', 'C')) AS pending,
    CAST(sum(CAST(lat AS DECIMAL(18, 12))) AS DOUBLE) / count(*) AS lat,
    CAST(sum(CAST(lng AS DECIMAL(18, 12))) AS DOUBLE) / count(*) AS lng
FROM (
    SELECT coalesce(list_grade, grade) AS g,
        CAST(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN latitude ELSE CASE boro WHEN 'MANHATTAN' THEN 40.7831 WHEN 'QUEENS' THEN 40.7282 WHEN 'BROOKLYN' THEN 40.6782 WHEN 'BRONX' THEN 40.8448 WHEN 'STATEN ISLAND' THEN 40.5795 END END AS DOUBLE) AS lat,
        CAST(CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN longitude ELSE CASE boro WHEN 'MANHATTAN' THEN -73.9712 WHEN 'QUEENS' THEN -73.7949 WHEN 'BROOKLYN' THEN -73.9442 WHEN 'BRONX' THEN -73.8648 WHEN 'STATEN ISLAND' THEN -74.1502 END END AS DOUBLE) AS lng
    FROM profiles
), (SELECT CAST(unnest(range(20)) AS INTEGER) AS zoom)
WHERE lat <> 0 AND lng <> 0 AND abs(lat) <= 85.0511 AND lng >= -180 AND lng < 180
GROUP BY ALL
