SELECT camis, pos, CASE WHEN violation_code IS NULL OR contains(violation_code, 'NaN') THEN 'This Data is Not Available yet' ELSE violation_code END AS code_label FROM history
