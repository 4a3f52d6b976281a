SELECT camis, coalesce(grade, 'N/A') AS grade_label FROM profiles
