SELECT run_name, split, side, fine_bin AS bin, (fine_bin - 0.5) / 50 AS centre, 1e-2 AS x_error,
       count(score) AS n_events,
       50 * n_events / nullif(sum(n_events) OVER whole, 0) AS density,
       50 * sqrt(n_events) / nullif(sum(n_events) OVER whole, 0) AS y_error
FROM (SELECT *, unnest(range(1, 51))::INT AS fine_bin FROM (SELECT DISTINCT run_name, split, side FROM split_scores))
LEFT JOIN split_scores USING (run_name, split, side, fine_bin)
GROUP BY run_name, split, side, fine_bin
WINDOW whole AS (PARTITION BY run_name, split, side)
