SELECT camis, pos, coalesce(CAST(strftime(inspection_date, '%Y-%m-%d') AS VARCHAR), 'This Data is Not Available yet') AS inspection_date, coalesce(CAST(action AS VARCHAR), 'This Data is Not Available yet') AS action, CASE WHEN violation_code IS NULL OR contains(violation_code, 'NaN') THEN 'This Data is Not Available yet' ELSE violation_code END AS code_label, CASE WHEN violation_description IS NULL OR contains(violation_description, 'NaN') THEN CASE WHEN coalesce(contains(action, 'No violations'), false) THEN 'No Violations Recorded' ELSE 'This Data is Not Available yet' END ELSE violation_description END AS description_label, coalesce(CAST(critical_flag AS VARCHAR), 'This Data is Not Available yet') AS critical_flag, coalesce(critical_flag = 'Critical', false) AS critical, coalesce(CAST(score AS VARCHAR), 'This Data is Not Available yet') AS score, coalesce(CAST(inspection_type AS VARCHAR), 'This Data is Not Available yet') AS inspection_type, grade FROM history WHERE camis IS NOT NULL
