SELECT _id, coalesce(CASE WHEN isnan(lat) THEN NULL ELSE lat END, CASE WHEN isnan(latitude) THEN NULL ELSE latitude END) AS lat, coalesce(CASE WHEN isnan(lng) THEN NULL ELSE lng END, CASE WHEN isnan(longitude) THEN NULL ELSE longitude END) AS lng FROM stored_documents
