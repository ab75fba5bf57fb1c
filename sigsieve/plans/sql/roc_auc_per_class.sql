-- The Mann-Whitney statistic, from mid-ranks.
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY run_name, class_no ORDER BY value)
              + (count(*) OVER (PARTITION BY run_name, class_no, value) - 1) / 2 AS place
    FROM test_cases)
SELECT *, avg(auc) OVER (PARTITION BY run_name) AS macro_auc
FROM (SELECT run_name, class_no, count(*) FILTER (is_positive) AS n_positive,
             count(*) FILTER (NOT is_positive) AS n_negative,
             (avg(place) FILTER (is_positive) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
      FROM ranked GROUP BY run_name, class_no)
