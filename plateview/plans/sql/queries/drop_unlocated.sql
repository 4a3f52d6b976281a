SELECT camis, lat, lng FROM (SELECT camis, CAST(CASE WHEN (latitude IS NOT NULL AND longitude IS NOT NULL) THEN latitude ELSE CASE upper(boro) WHEN 'MANHATTAN' THEN 40.7831 WHEN 'QUEENS' THEN 40.7282 WHEN 'BROOKLYN' THEN 40.6782 WHEN 'BRONX' THEN 40.8448 WHEN 'STATEN ISLAND' THEN 40.5795 END END AS DOUBLE) AS lat, CAST(CASE WHEN (latitude IS NOT NULL AND longitude IS NOT NULL) THEN longitude ELSE CASE upper(boro) WHEN 'MANHATTAN' THEN -73.9712 WHEN 'QUEENS' THEN -73.7949 WHEN 'BROOKLYN' THEN -73.9442 WHEN 'BRONX' THEN -73.8648 WHEN 'STATEN ISLAND' THEN -74.1502 END END AS DOUBLE) AS lng FROM profiles) AS p WHERE lat IS NOT NULL AND lng IS NOT NULL
