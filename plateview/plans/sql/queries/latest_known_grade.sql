SELECT camis, grade, grade_date FROM profiles
