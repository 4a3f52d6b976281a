SELECT camis, strftime(grade_date, '%Y-%m-%d') AS grade_date FROM profiles
