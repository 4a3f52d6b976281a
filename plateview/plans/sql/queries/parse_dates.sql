SELECT camis, inspection_date AS inspection_date_text, grade_date AS grade_date_text, CASE WHEN (regexp_full_match(inspection_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND NOT suffix(inspection_date, '-0000')) THEN CAST(try_strptime(inspection_date, '%d-%m-%Y') AS DATE) END AS inspection_date, CASE WHEN (regexp_full_match(grade_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}') AND NOT suffix(grade_date, '-0000')) THEN CAST(try_strptime(grade_date, '%d-%m-%Y') AS DATE) END AS grade_date FROM inspection_rows
