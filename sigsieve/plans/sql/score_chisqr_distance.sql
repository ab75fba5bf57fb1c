WITH counts AS (
    SELECT run_name, side, least(flow_bin, 20) AS bin,
           count(*) FILTER (split = 'train' AND score BETWEEN 0 AND 1) AS a,
           count(*) FILTER (split = 'test' AND score BETWEEN 0 AND 1) AS b
    FROM split_scores GROUP BY ALL)
SELECT run_name, side, (count(*) FILTER (a > 0 AND b > 0))::INT AS n_bins,
       sum(IF(a > 0 AND b > 0, (x - y) ** 2 / (x + y), 0)) AS distance
FROM (SELECT *, 20 * a / sum(a) OVER whole AS x, 20 * b / sum(b) OVER whole AS y
      FROM counts WINDOW whole AS (PARTITION BY run_name, side))
GROUP BY ALL
