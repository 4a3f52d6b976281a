SELECT * FROM inspection_rows ORDER BY camis ASC NULLS FIRST, dba ASC NULLS FIRST, boro ASC NULLS FIRST, building ASC NULLS FIRST, street ASC NULLS FIRST, zipcode ASC NULLS FIRST, phone ASC NULLS FIRST, cuisine ASC NULLS FIRST, inspection_date ASC NULLS FIRST, action ASC NULLS FIRST, violation_code ASC NULLS FIRST, violation_description ASC NULLS FIRST, critical_flag ASC NULLS FIRST, score ASC NULLS FIRST, grade ASC NULLS FIRST, grade_date ASC NULLS FIRST, inspection_type ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, nta ASC NULLS FIRST, loaded_at ASC NULLS FIRST LIMIT 5
