SELECT *, 2 * tp / (2 * tp + fp + fn) AS f1, avg(f1) OVER (PARTITION BY run_name) AS macro_f1
FROM (SELECT run_name, class_no, count(*) FILTER (label = class_no AND predicted = class_no) AS tp,
             count(*) FILTER (label != class_no AND predicted = class_no) AS fp,
             count(*) FILTER (label = class_no AND predicted != class_no) AS fn
      FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS class_no FROM usable_scores WHERE split = 'test')
      GROUP BY ALL)
WHERE tp + fp + fn > 0
