SELECT * FROM searches WHERE id IS NOT NULL AND datetime IS NOT NULL
