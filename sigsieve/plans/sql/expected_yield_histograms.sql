SELECT run_name, side, fine_bin AS bin, count(score) AS n_events, coalesce(sum(139000 * weight), 0) AS expected
FROM (SELECT *, unnest(range(1, 51))::INT AS fine_bin
      FROM (SELECT DISTINCT run_name, unnest(['signal', 'background']) AS side FROM split_scores))
LEFT JOIN split_scores USING (run_name, side, fine_bin)
GROUP BY ALL
