SELECT * FROM preselected WHERE is_nominal AND label BETWEEN 0 AND 4
