-- Cleaned inspection rows: tokens to null, categories normalised, day-first
-- dates, numeric id, score and coordinates. One row per raw row.
SELECT
    CASE WHEN regexp_full_match(camis, '[0-9]+') THEN TRY_CAST(camis AS BIGINT) END AS camis,
    dba,
    upper(trim(boro, ' ')) AS boro,
    building,
    street,
    regexp_replace(zipcode, '\.0$', '') AS zipcode,
    regexp_replace(phone, '\.0$', '') AS phone,
    upper(trim(cuisine, ' ')) AS cuisine,
    CASE WHEN (regexp_full_match(inspection_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND NOT suffix(inspection_date, '-0000')) THEN CAST(try_strptime(inspection_date, '%d-%m-%Y') AS DATE) END AS inspection_date,
    action,
    violation_code,
    violation_description,
    critical_flag,
    CASE WHEN regexp_full_match(regexp_replace(score, '\.0$', ''), '[0-9]+')
         THEN TRY_CAST(regexp_replace(score, '\.0$', '') AS INTEGER) END AS score,
    upper(trim(grade, ' ')) AS grade,
    CASE WHEN (regexp_full_match(grade_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND NOT suffix(grade_date, '-0000')) THEN CAST(try_strptime(grade_date, '%d-%m-%Y') AS DATE) END AS grade_date,
    inspection_type,
    CASE WHEN regexp_full_match(latitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(latitude AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(longitude, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(longitude AS DOUBLE) END AS longitude,
    nta
FROM (
  SELECT
    CASE WHEN trim(camis, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE camis END AS camis,
    CASE WHEN trim(dba, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE dba END AS dba,
    CASE WHEN trim(boro, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE boro END AS boro,
    CASE WHEN trim(building, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE building END AS building,
    CASE WHEN trim(street, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE street END AS street,
    CASE WHEN trim(zipcode, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE zipcode END AS zipcode,
    CASE WHEN trim(phone, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE phone END AS phone,
    CASE WHEN trim(cuisine, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE cuisine END AS cuisine,
    CASE WHEN trim(inspection_date, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE inspection_date END AS inspection_date,
    CASE WHEN trim(action, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE action END AS action,
    CASE WHEN trim(violation_code, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE violation_code END AS violation_code,
    CASE WHEN trim(violation_description, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE violation_description END AS violation_description,
    CASE WHEN trim(critical_flag, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE critical_flag END AS critical_flag,
    CASE WHEN trim(score, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE score END AS score,
    CASE WHEN trim(grade, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE grade END AS grade,
    CASE WHEN trim(grade_date, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE grade_date END AS grade_date,
    CASE WHEN trim(inspection_type, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE inspection_type END AS inspection_type,
    CASE WHEN trim(latitude, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE latitude END AS latitude,
    CASE WHEN trim(longitude, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE longitude END AS longitude,
    CASE WHEN trim(nta, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE nta END AS nta
  FROM inspection_rows
) AS tokens_removed
