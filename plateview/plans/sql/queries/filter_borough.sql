SELECT camis, boro FROM profiles WHERE boro = upper('brooklyn')
