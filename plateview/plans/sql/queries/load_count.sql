SELECT CAST(count(*) AS BIGINT) AS n FROM inspection_rows
