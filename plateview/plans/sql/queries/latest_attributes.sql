SELECT camis, dba, boro, building, street, zipcode, phone, cuisine, nta, latitude, longitude FROM profiles
