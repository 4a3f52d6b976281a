SELECT camis, latest_inspection_date, latest_grade_date, latest_action, latest_violation_code, latest_violation_description, latest_critical_flag, latest_score, latest_inspection_type, latest_grade FROM profiles
