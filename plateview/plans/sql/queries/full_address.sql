SELECT camis, coalesce(building, '') || ' ' || coalesce(street, '') || ', ' || coalesce(boro, '') || ' ' || coalesce(zipcode, '') AS address FROM profiles
