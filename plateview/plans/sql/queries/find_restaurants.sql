SELECT camis, dba, boro, cuisine, zipcode, nta, grade, coalesce(list_grade, grade) AS list_grade, CASE WHEN coalesce(list_grade, grade) IN ('A', 'B', 'C') THEN coalesce(list_grade, grade) ELSE 'pending' END AS badge, coalesce(coalesce(list_grade, grade), 'N/A') AS grade_label, replace(dba, '**', '') AS display_name, concat_ws(' | ', cuisine, boro) AS subtitle, concat_ws(' ', building, street) AS street_line, strftime(grade_date, '%d-%m-%Y') AS grade_date_text FROM (SELECT * FROM (SELECT *, CASE WHEN regexp_full_match(replace(replace(upper(regexp_replace('pizza', '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'ẞ', 'SS'), 'ﬁ', 'FI'), '[\p{Nd}]+') THEN 'zip' WHEN EXISTS (SELECT 1 FROM neighborhoods n WHERE contains(upper(n.name), replace(replace(upper(regexp_replace('pizza', '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'ẞ', 'SS'), 'ﬁ', 'FI'))) THEN 'neighborhood' ELSE 'text' END AS route FROM profiles) AS routed WHERE boro = upper('Brooklyn') AND ((route = 'zip' AND zipcode = replace(replace(upper(regexp_replace('pizza', '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'ẞ', 'SS'), 'ﬁ', 'FI')) OR (route = 'neighborhood' AND upper(nta) IN (SELECT upper(n.code) FROM neighborhoods n WHERE contains(upper(n.name), replace(replace(upper(regexp_replace('pizza', '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'ẞ', 'SS'), 'ﬁ', 'FI')))) OR (route = 'text' AND (coalesce(contains(upper(dba), replace(replace(upper(regexp_replace('pizza', '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'ẞ', 'SS'), 'ﬁ', 'FI')), false) OR coalesce(contains(upper(street), replace(replace(upper(regexp_replace('pizza', '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'ẞ', 'SS'), 'ﬁ', 'FI')), false) OR coalesce(contains(upper(boro), replace(replace(upper(regexp_replace('pizza', '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'ẞ', 'SS'), 'ﬁ', 'FI')), false) OR coalesce(contains(upper(cuisine), replace(replace(upper(regexp_replace('pizza', '^[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')), 'ẞ', 'SS'), 'ﬁ', 'FI')), false)))) ORDER BY camis ASC NULLS LAST LIMIT 200) AS found
