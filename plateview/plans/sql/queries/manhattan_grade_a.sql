SELECT camis, dba, grade_date FROM profiles WHERE boro = 'MANHATTAN' AND grade = 'A'
