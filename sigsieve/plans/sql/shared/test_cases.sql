SELECT run_name, class_no, value, label = class_no AS is_positive
FROM (SELECT run_name, label, unnest(probs) AS value, unnest([0, 1, 2, 3, 4]) AS class_no
      FROM usable_scores WHERE split = 'test')
