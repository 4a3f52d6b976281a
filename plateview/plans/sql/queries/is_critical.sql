SELECT camis, pos, critical_flag, coalesce(critical_flag = 'Critical', false) AS critical FROM history
