SELECT camis, grade FROM profiles WHERE grade = upper('b')
