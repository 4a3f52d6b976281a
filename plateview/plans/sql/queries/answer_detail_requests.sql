SELECT d.request_id, d.camis_id, r.camis IS NOT NULL AS found, r.dba, r.grade, r.badge, r.address, r.phone, r.inspection_date FROM (SELECT request_id, CASE WHEN regexp_full_match(trim(camis, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(camis, ' ') AS BIGINT) END AS camis_id FROM detail_requests) AS d LEFT JOIN (SELECT camis, dba, boro, zipcode, coalesce(building, '') || ' ' || coalesce(street, '') || ', ' || coalesce(boro, '') || ' ' || coalesce(zipcode, '') AS address, coalesce(CAST(phone AS VARCHAR), 'This Data is Not Available yet') AS phone, coalesce(CAST(cuisine AS VARCHAR), 'This Data is Not Available yet') AS cuisine, coalesce(latest_grade, grade) AS grade, coalesce(coalesce(latest_grade, grade), 'N/A') AS grade_label, CASE WHEN coalesce(latest_grade, grade) IN ('A', 'B', 'C') THEN coalesce(latest_grade, grade) ELSE 'pending' END AS badge, strftime(coalesce(latest_grade_date, grade_date), '%Y-%m-%d') AS grade_date, coalesce(CAST(strftime(latest_inspection_date, '%Y-%m-%d') AS VARCHAR), 'This Data is Not Available yet') AS inspection_date, coalesce(CAST(latest_action AS VARCHAR), 'This Data is Not Available yet') AS action, coalesce(CAST(latest_score AS VARCHAR), 'This Data is Not Available yet') AS score, coalesce(CAST(latest_critical_flag AS VARCHAR), 'This Data is Not Available yet') AS critical_flag, coalesce(CAST(latest_inspection_type AS VARCHAR), 'This Data is Not Available yet') AS inspection_type, latitude, longitude FROM profiles WHERE camis IS NOT NULL) AS r ON d.camis_id = r.camis
