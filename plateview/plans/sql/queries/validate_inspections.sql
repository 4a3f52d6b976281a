SELECT column_name, row_count, raw_nulls, tokens, unreadable, row_count - raw_nulls - tokens - unreadable AS kept FROM (
SELECT 'camis' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE camis IS NULL) AS BIGINT) AS raw_nulls, CAST(count(*) FILTER (WHERE (camis IS NOT NULL AND trim(camis, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}'))) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE (camis IS NOT NULL AND NOT (camis IS NOT NULL AND trim(camis, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}')) AND (NOT regexp_full_match(camis, '[0-9]+') OR TRY_CAST(camis AS BIGINT) IS NULL))) AS BIGINT) AS unreadable FROM inspection_rows
UNION ALL
SELECT 'dba' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE dba IS NULL) AS BIGINT) AS raw_nulls, CAST(count(*) FILTER (WHERE (dba IS NOT NULL AND trim(dba, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}'))) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS unreadable FROM inspection_rows
UNION ALL
SELECT 'boro' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE boro IS NULL) AS BIGINT) AS raw_nulls, CAST(count(*) FILTER (WHERE (boro IS NOT NULL AND trim(boro, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}'))) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS unreadable FROM inspection_rows
UNION ALL
SELECT 'building' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE building IS NULL) AS BIGINT) AS raw_nulls, CAST(count(*) FILTER (WHERE (building IS NOT NULL AND trim(building, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}'))) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS unreadable FROM inspection_rows
UNION ALL
SELECT 'street' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE street IS NULL) AS BIGINT) AS raw_nulls, CAST(count(*) FILTER (WHERE (street IS NOT NULL AND trim(street, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}'))) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS unreadable FROM inspection_rows
UNION ALL
SELECT 'zipcode' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE zipcode IS NULL) AS BIGINT) AS raw_nulls, CAST(count(*) FILTER (WHERE (zipcode IS NOT NULL AND trim(zipcode, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}'))) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS unreadable FROM inspection_rows
UNION ALL
SELECT 'phone' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE phone IS NULL) AS BIGINT) AS raw_nulls, CAST(count(*) FILTER (WHERE (phone IS NOT NULL AND trim(phone, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}'))) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS unreadable FROM inspection_rows
UNION ALL
SELECT 'cuisine' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE cuisine IS NULL) AS BIGINT) AS raw_nulls, CAST(count(*) FILTER (WHERE (cuisine IS NOT NULL AND trim(cuisine, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}'))) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS unreadable FROM inspection_rows
UNION ALL
SELECT 'inspection_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE inspection_date IS NULL) AS BIGINT) AS raw_nulls, CAST(count(*) FILTER (WHERE (inspection_date IS NOT NULL AND trim(inspection_date, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}'))) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE (inspection_date IS NOT NULL AND NOT (inspection_date IS NOT NULL AND trim(inspection_date, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}')) AND (NOT (regexp_full_match(inspection_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND NOT suffix(inspection_date, '-0000')) OR try_strptime(inspection_date, '%d-%m-%Y') IS NULL))) AS BIGINT) AS unreadable FROM inspection_rows
UNION ALL
SELECT 'action' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE action IS NULL) AS BIGINT) AS raw_nulls, CAST(count(*) FILTER (WHERE (action IS NOT NULL AND trim(action, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}'))) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS unreadable FROM inspection_rows
UNION ALL
SELECT 'violation_code' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE violation_code IS NULL) AS BIGINT) AS raw_nulls, CAST(count(*) FILTER (WHERE (violation_code IS NOT NULL AND trim(violation_code, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}'))) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS unreadable FROM inspection_rows
UNION ALL
SELECT 'violation_description' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE violation_description IS NULL) AS BIGINT) AS raw_nulls, CAST(count(*) FILTER (WHERE (violation_description IS NOT NULL AND trim(violation_description, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}'))) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS unreadable FROM inspection_rows
UNION ALL
SELECT 'critical_flag' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE critical_flag IS NULL) AS BIGINT) AS raw_nulls, CAST(count(*) FILTER (WHERE (critical_flag IS NOT NULL AND trim(critical_flag, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}'))) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS unreadable FROM inspection_rows
UNION ALL
SELECT 'score' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE score IS NULL) AS BIGINT) AS raw_nulls, CAST(count(*) FILTER (WHERE (score IS NOT NULL AND trim(score, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}'))) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE (score IS NOT NULL AND NOT (score IS NOT NULL AND trim(score, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}')) AND (NOT regexp_full_match(regexp_replace(score, '\.0$', ''), '[0-9]+') OR TRY_CAST(regexp_replace(score, '\.0$', '') AS INTEGER) IS NULL))) AS BIGINT) AS unreadable FROM inspection_rows
UNION ALL
SELECT 'grade' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE grade IS NULL) AS BIGINT) AS raw_nulls, CAST(count(*) FILTER (WHERE (grade IS NOT NULL AND trim(grade, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}'))) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS unreadable FROM inspection_rows
UNION ALL
SELECT 'grade_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE grade_date IS NULL) AS BIGINT) AS raw_nulls, CAST(count(*) FILTER (WHERE (grade_date IS NOT NULL AND trim(grade_date, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}'))) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE (grade_date IS NOT NULL AND NOT (grade_date IS NOT NULL AND trim(grade_date, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}')) AND (NOT (regexp_full_match(grade_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND NOT suffix(grade_date, '-0000')) OR try_strptime(grade_date, '%d-%m-%Y') IS NULL))) AS BIGINT) AS unreadable FROM inspection_rows
UNION ALL
SELECT 'inspection_type' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE inspection_type IS NULL) AS BIGINT) AS raw_nulls, CAST(count(*) FILTER (WHERE (inspection_type IS NOT NULL AND trim(inspection_type, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}'))) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS unreadable FROM inspection_rows
UNION ALL
SELECT 'latitude' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE latitude IS NULL) AS BIGINT) AS raw_nulls, CAST(count(*) FILTER (WHERE (latitude IS NOT NULL AND trim(latitude, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}'))) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE (latitude IS NOT NULL AND NOT (latitude IS NOT NULL AND trim(latitude, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}')) AND (NOT regexp_full_match(latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') OR TRY_CAST(latitude AS DOUBLE) IS NULL))) AS BIGINT) AS unreadable FROM inspection_rows
UNION ALL
SELECT 'longitude' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE longitude IS NULL) AS BIGINT) AS raw_nulls, CAST(count(*) FILTER (WHERE (longitude IS NOT NULL AND trim(longitude, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}'))) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE (longitude IS NOT NULL AND NOT (longitude IS NOT NULL AND trim(longitude, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}')) AND (NOT regexp_full_match(longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') OR TRY_CAST(longitude AS DOUBLE) IS NULL))) AS BIGINT) AS unreadable FROM inspection_rows
UNION ALL
SELECT 'nta' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE nta IS NULL) AS BIGINT) AS raw_nulls, CAST(count(*) FILTER (WHERE (nta IS NOT NULL AND trim(nta, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}'))) AS BIGINT) AS tokens, CAST(count(*) FILTER (WHERE false) AS BIGINT) AS unreadable FROM inspection_rows
) AS per_column
