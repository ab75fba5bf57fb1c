SELECT * FROM usable_scores WHERE split IN ('train', 'test')
