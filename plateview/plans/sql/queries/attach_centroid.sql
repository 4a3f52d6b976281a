SELECT camis, boro, CAST(CASE upper(boro) WHEN 'MANHATTAN' THEN 40.7831 WHEN 'QUEENS' THEN 40.7282 WHEN 'BROOKLYN' THEN 40.6782 WHEN 'BRONX' THEN 40.8448 WHEN 'STATEN ISLAND' THEN 40.5795 END AS DOUBLE) AS centroid_lat, CAST(CASE upper(boro) WHEN 'MANHATTAN' THEN -73.9712 WHEN 'QUEENS' THEN -73.7949 WHEN 'BROOKLYN' THEN -73.9442 WHEN 'BRONX' THEN -73.8648 WHEN 'STATEN ISLAND' THEN -74.1502 END AS DOUBLE) AS centroid_lng FROM profiles
