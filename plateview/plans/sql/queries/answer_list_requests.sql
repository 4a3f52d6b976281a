SELECT request_id, pos, camis, list_grade FROM (SELECT * FROM (SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY camis ASC NULLS LAST) AS INTEGER) AS pos FROM (SELECT r.request_id, p.camis, coalesce(p.list_grade, p.grade) AS list_grade, p.latitude, p.longitude, p.boro, p.dba, p.cuisine FROM (SELECT *, CASE WHEN t IS NOT NULL THEN CASE WHEN regexp_full_match(t, '[\p{Nd}]+') THEN 'zip' WHEN EXISTS (SELECT 1 FROM neighborhoods n WHERE contains(upper(n.name), t)) THEN 'neighborhood' ELSE 'text' END END AS route FROM (SELECT request_id, CASE WHEN borough <> '' THEN upper(borough) END AS b, CASE WHEN cuisine <> '' THEN upper(cuisine) END AS c, CASE WHEN grade <> '' THEN upper(grade) END AS g, CASE WHEN search <> '' THEN replace(replace(upper(regexp_replace(search, '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'ẞ', 'SS'), 'ﬁ', 'FI') END AS t FROM list_requests) AS req) AS r JOIN profiles AS p ON (r.b IS NULL OR p.boro = r.b) AND (r.c IS NULL OR p.cuisine = r.c) AND (r.g IS NULL OR (r.g = 'Z' AND (p.grade = 'Z' OR p.grade IS NULL)) OR (r.g <> 'Z' AND p.grade = r.g)) AND (r.t IS NULL OR (r.route = 'zip' AND p.zipcode = r.t) OR (r.route = 'neighborhood' AND upper(p.nta) IN (SELECT upper(n.code) FROM neighborhoods n WHERE contains(upper(n.name), r.t))) OR (r.route = 'text' AND (coalesce(contains(upper(p.dba), r.t), false) OR coalesce(contains(upper(p.street), r.t), false) OR coalesce(contains(upper(p.boro), r.t), false) OR coalesce(contains(upper(p.cuisine), r.t), false))))) AS m) AS numbered WHERE pos <= 200) AS a
