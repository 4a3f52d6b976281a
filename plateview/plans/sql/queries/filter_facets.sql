SELECT camis, boro, cuisine, grade FROM profiles WHERE boro = upper('Queens') AND grade = upper('a')
