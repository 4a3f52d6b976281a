SELECT camis, pos, CASE WHEN violation_description IS NULL OR contains(violation_description, 'NaN') THEN CASE WHEN coalesce(contains(action, 'No violations'), false) THEN 'No Violations Recorded' ELSE 'This Data is Not Available yet' END ELSE violation_description END AS description_label FROM history
