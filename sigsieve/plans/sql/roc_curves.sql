SELECT run_name, class_no, value AS threshold,
       (sum(p) OVER (whole ORDER BY value DESC))::BIGINT AS n_true,
       (sum(n) OVER (whole ORDER BY value DESC))::BIGINT AS n_false,
       n_true / nullif(sum(p) OVER whole, 0) AS tpr, n_false / nullif(sum(n) OVER whole, 0) AS fpr
FROM (SELECT run_name, class_no, value, count(*) FILTER (is_positive) AS p, count(*) FILTER (NOT is_positive) AS n
      FROM test_cases GROUP BY ALL)
WINDOW whole AS (PARTITION BY run_name, class_no)
