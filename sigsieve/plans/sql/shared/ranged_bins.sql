-- All 22 bins of each run, split and side, and whether they overlap the range of the run's test scores.
WITH ranges AS (
    SELECT run_name, least(1, min(score) FILTER (split = 'test')) AS x_min,
           greatest(0, max(score) FILTER (split = 'test')) AS x_max
    FROM split_scores GROUP BY ALL),
bins AS (SELECT *, unnest(range(22))::INT AS flow_bin FROM (SELECT DISTINCT run_name, split, side FROM split_scores))
SELECT run_name, split, side, flow_bin AS bin, x_min, x_max,
       coalesce(sum(weight), 0) AS content, coalesce(sum(weight * weight), 0) AS squares,
       flow_bin BETWEEN 1 AND 20 AND flow_bin / 20 > x_min AND (flow_bin - 1) / 20 < x_max AS is_shown
FROM bins JOIN ranges USING (run_name) LEFT JOIN split_scores USING (run_name, split, side, flow_bin)
GROUP BY ALL
