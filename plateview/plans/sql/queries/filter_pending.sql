SELECT camis, grade FROM profiles WHERE grade = 'Z' OR grade IS NULL
