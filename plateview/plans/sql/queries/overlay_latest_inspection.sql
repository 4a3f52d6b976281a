SELECT camis, coalesce(latest_grade, grade) AS grade, coalesce(latest_grade_date, grade_date) AS grade_date, latest_inspection_date AS inspection_date, latest_inspection_type AS inspection_type, latest_action AS action, latest_score AS score, latest_critical_flag AS critical_flag FROM profiles
