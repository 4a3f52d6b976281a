SELECT
    camis,
    CASE WHEN trim(dba, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE dba END AS dba,
    upper(trim(CASE WHEN trim(boro, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE boro END, ' ')) AS boro,
    CASE WHEN trim(building, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE building END AS building,
    CASE WHEN trim(street, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE street END AS street,
    CASE WHEN CASE WHEN isnan(zipcode) THEN NULL ELSE zipcode END IS NULL THEN NULL WHEN CASE WHEN isnan(zipcode) THEN NULL ELSE zipcode END = floor(CASE WHEN isnan(zipcode) THEN NULL ELSE zipcode END) THEN CAST(CAST(CASE WHEN isnan(zipcode) THEN NULL ELSE zipcode END AS BIGINT) AS VARCHAR) ELSE CAST(CASE WHEN isnan(zipcode) THEN NULL ELSE zipcode END AS VARCHAR) END AS zipcode,
    CASE WHEN CASE WHEN isnan(phone) THEN NULL ELSE phone END IS NULL THEN NULL WHEN CASE WHEN isnan(phone) THEN NULL ELSE phone END = floor(CASE WHEN isnan(phone) THEN NULL ELSE phone END) THEN CAST(CAST(CASE WHEN isnan(phone) THEN NULL ELSE phone END AS BIGINT) AS VARCHAR) ELSE CAST(CASE WHEN isnan(phone) THEN NULL ELSE phone END AS VARCHAR) END AS phone,
    upper(trim(CASE WHEN trim(cuisine, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE cuisine END, ' ')) AS cuisine,
    CASE WHEN regexp_full_match(CASE WHEN trim(inspection_date, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE inspection_date END, '[0-9]{2}-[0-9]{2}-([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])') THEN CAST(try_strptime(CASE WHEN trim(inspection_date, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE inspection_date END, '%d-%m-%Y') AS DATE) END AS inspection_date,
    CASE WHEN trim(action, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE action END AS action,
    CASE WHEN trim(violation_code, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE violation_code END AS violation_code,
    CASE WHEN trim(violation_description, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE violation_description END AS violation_description,
    CASE WHEN trim(critical_flag, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE critical_flag END AS critical_flag,
    CAST(trunc(CASE WHEN isnan(score) THEN NULL ELSE score END) AS INTEGER) AS score,
    upper(trim(CASE WHEN trim(grade, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE grade END, ' ')) AS grade,
    CASE WHEN regexp_full_match(CASE WHEN trim(grade_date, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE grade_date END, '[0-9]{2}-[0-9]{2}-([1-9][0-9]{3}|0[1-9][0-9]{2}|00[1-9][0-9]|000[1-9])') THEN CAST(try_strptime(CASE WHEN trim(grade_date, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE grade_date END, '%d-%m-%Y') AS DATE) END AS grade_date,
    CASE WHEN trim(inspection_type, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE inspection_type END AS inspection_type,
    coalesce(CASE WHEN isnan(lat) THEN NULL ELSE lat END, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END, location.coordinates[2]) AS latitude,
    coalesce(CASE WHEN isnan(lng) THEN NULL ELSE lng END, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END, location.coordinates[1]) AS longitude,
    CASE WHEN trim(nta, ' ') IN ('', 'NaN', '{"$numberDouble": "NaN"}') THEN NULL ELSE nta END AS nta
FROM stored_documents
