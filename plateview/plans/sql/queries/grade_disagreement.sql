SELECT camis, grade, coalesce(list_grade, grade) AS list_grade FROM profiles WHERE grade IS DISTINCT FROM coalesce(list_grade, grade)
