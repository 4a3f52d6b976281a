SELECT camis, dba, upper(trim(boro, ' ')) AS boro, building, street, zipcode, phone, upper(trim(cuisine, ' ')) AS cuisine, inspection_date, action, violation_code, violation_description, critical_flag, score, upper(trim(grade, ' ')) AS grade, grade_date, inspection_type, latitude, longitude, nta, loaded_at FROM inspection_rows
