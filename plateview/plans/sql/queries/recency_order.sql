SELECT camis, inspection_date, grade_date, CAST(dense_rank() OVER (ORDER BY inspection_date DESC NULLS LAST, grade_date DESC NULLS LAST) AS BIGINT) AS recency_rank FROM clean
