WITH counts AS (
    SELECT run_name, least(floor(999 * value::DOUBLE), 999) AS threshold_no,
           count(*) FILTER (is_positive) AS p, count(*) FILTER (NOT is_positive) AS n
    FROM test_cases GROUP BY ALL),
thresholds AS (
    SELECT run_name, sum(p) AS all_p, sum(n) AS all_n, unnest(range(1000))::INT AS threshold_no
    FROM counts GROUP BY run_name)
SELECT run_name, thresholds.threshold_no, coalesce(sum(p) OVER above, 0)::BIGINT AS tp,
       coalesce(sum(n) OVER above, 0)::BIGINT AS fp,
       (all_p - tp)::BIGINT AS fn, (all_n - fp)::BIGINT AS tn, IF(tp + fp = 0, 0, tp / (tp + fp)) AS precision,
       tp / all_p AS recall
FROM thresholds LEFT JOIN counts USING (run_name, threshold_no)
WINDOW above AS (PARTITION BY run_name ORDER BY thresholds.threshold_no DESC)
