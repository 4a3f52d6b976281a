SELECT camis, grade, CASE upper(grade) WHEN 'A' THEN '#003399' WHEN 'B' THEN '#4B8B3B' WHEN 'C' THEN '#B65C2B' ELSE '#A0A0A0' END AS color FROM profiles
