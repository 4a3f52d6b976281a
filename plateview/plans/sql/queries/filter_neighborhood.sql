SELECT camis, nta FROM profiles WHERE NOT EXISTS (SELECT 1 FROM neighborhoods WHERE upper(name) = upper('murray hollow')) OR upper(nta) IN (SELECT upper(code) FROM neighborhoods WHERE upper(name) = upper('murray hollow'))
