SELECT camis, concat_ws(' | ', cuisine, boro) AS subtitle, concat_ws(' ', building, street) AS street_line FROM profiles
