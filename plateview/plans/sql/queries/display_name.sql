SELECT camis, replace(dba, '**', '') AS display_name FROM profiles
