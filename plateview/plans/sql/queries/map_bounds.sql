SELECT CAST(count(*) AS BIGINT) AS marker_count, min(lat) - 0.2 * (max(lat) - min(lat)) AS south, max(lat) + 0.2 * (max(lat) - min(lat)) AS north, min(lng) - 0.2 * (max(lng) - min(lng)) AS west, max(lng) + 0.2 * (max(lng) - min(lng)) AS east, coalesce(((min(lat) - 0.2 * (max(lat) - min(lat))) + (max(lat) + 0.2 * (max(lat) - min(lat)))) / 2, 40.75) AS center_lat, coalesce(((min(lng) - 0.2 * (max(lng) - min(lng))) + (max(lng) + 0.2 * (max(lng) - min(lng)))) / 2, -73.99) AS center_lng FROM (SELECT camis, lat, lng, coalesce(dba, '') AS name, coalesce(cuisine, '') AS cuisine, coalesce(lg, '') AS grade, CASE upper(lg) WHEN 'A' THEN '#003399' WHEN 'B' THEN '#4B8B3B' WHEN 'C' THEN '#B65C2B' ELSE '#A0A0A0' END AS color FROM (SELECT camis, dba, cuisine, coalesce(list_grade, grade) AS lg, CAST(CASE WHEN (latitude IS NOT NULL AND longitude IS NOT NULL) THEN latitude ELSE CASE upper(boro) WHEN 'MANHATTAN' THEN 40.7831 WHEN 'QUEENS' THEN 40.7282 WHEN 'BROOKLYN' THEN 40.6782 WHEN 'BRONX' THEN 40.8448 WHEN 'STATEN ISLAND' THEN 40.5795 END END AS DOUBLE) AS lat, CAST(CASE WHEN (latitude IS NOT NULL AND longitude IS NOT NULL) THEN longitude ELSE CASE upper(boro) WHEN 'MANHATTAN' THEN -73.9712 WHEN 'QUEENS' THEN -73.7949 WHEN 'BROOKLYN' THEN -73.9442 WHEN 'BRONX' THEN -73.8648 WHEN 'STATEN ISLAND' THEN -74.1502 END END AS DOUBLE) AS lng FROM (SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(replace(replace(upper(regexp_replace('pizza', '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'ẞ', 'SS'), 'ﬁ', 'FI'), '[\p{Nd}]+') THEN 'zip' WHEN EXISTS (SELECT 1 FROM neighborhoods n WHERE contains(upper(n.name), replace(replace(upper(regexp_replace('pizza', '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'ẞ', 'SS'), 'ﬁ', 'FI'))) THEN 'neighborhood' ELSE 'text' END AS route FROM profiles) AS routed WHERE boro = upper('Brooklyn') AND ((route = 'zip' AND zipcode = replace(replace(upper(regexp_replace('pizza', '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'ẞ', 'SS'), 'ﬁ', 'FI')) OR (route = 'neighborhood' AND upper(nta) IN (SELECT upper(n.code) FROM neighborhoods n WHERE contains(upper(n.name), replace(replace(upper(regexp_replace('pizza', '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'ẞ', 'SS'), 'ﬁ', 'FI')))) OR (route = 'text' AND (coalesce(contains(upper(dba), replace(replace(upper(regexp_replace('pizza', '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'ẞ', 'SS'), 'ﬁ', 'FI')), false) OR coalesce(contains(upper(street), replace(replace(upper(regexp_replace('pizza', '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'ẞ', 'SS'), 'ﬁ', 'FI')), false) OR coalesce(contains(upper(boro), replace(replace(upper(regexp_replace('pizza', '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'ẞ', 'SS'), 'ﬁ', 'FI')), false) OR coalesce(contains(upper(cuisine), replace(replace(upper(regexp_replace('pizza', '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'ẞ', 'SS'), 'ﬁ', 'FI')), false)))) ORDER BY camis ASC NULLS LAST LIMIT 200) AS found) AS m WHERE lat IS NOT NULL AND lng IS NOT NULL AND lat <> 0 AND lng <> 0) AS mk
