SELECT camis, grade, CASE WHEN grade IN ('A', 'B', 'C') THEN grade ELSE 'pending' END AS badge FROM profiles
