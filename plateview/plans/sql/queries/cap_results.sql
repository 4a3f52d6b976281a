SELECT camis, pos FROM (SELECT camis, CAST(row_number() OVER (ORDER BY camis ASC NULLS LAST) AS INTEGER) AS pos FROM profiles) AS numbered WHERE pos <= 200
