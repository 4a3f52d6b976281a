SELECT _id, camis, lat, lng FROM (SELECT _id, camis, coalesce(CASE WHEN isnan(lat) OR lat = 0 THEN NULL ELSE lat END, CASE WHEN isnan(latitude) OR latitude = 0 THEN NULL ELSE latitude END, CASE WHEN isnan(location.coordinates[2]) OR location.coordinates[2] = 0 THEN NULL ELSE location.coordinates[2] END) AS lat, coalesce(CASE WHEN isnan(lng) OR lng = 0 THEN NULL ELSE lng END, CASE WHEN isnan(longitude) OR longitude = 0 THEN NULL ELSE longitude END, CASE WHEN isnan(location.coordinates[1]) OR location.coordinates[1] = 0 THEN NULL ELSE location.coordinates[1] END) AS lng FROM stored_documents) AS d WHERE lat IS NOT NULL AND lng IS NOT NULL
