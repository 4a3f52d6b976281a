SELECT camis, coalesce(CAST(phone AS VARCHAR), 'This Data is Not Available yet') AS phone, coalesce(CAST(cuisine AS VARCHAR), 'This Data is Not Available yet') AS cuisine, coalesce(CAST(strftime(latest_inspection_date, '%Y-%m-%d') AS VARCHAR), 'This Data is Not Available yet') AS inspection_date, coalesce(CAST(latest_action AS VARCHAR), 'This Data is Not Available yet') AS action, coalesce(CAST(latest_critical_flag AS VARCHAR), 'This Data is Not Available yet') AS critical_flag, coalesce(CAST(latest_score AS VARCHAR), 'This Data is Not Available yet') AS score, coalesce(CAST(latest_inspection_type AS VARCHAR), 'This Data is Not Available yet') AS inspection_type FROM profiles
