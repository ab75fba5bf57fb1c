SELECT run_name, split, batch_no, label, count(weight) AS n_events, avg(weight) AS mean_weight,
       avg(IF(label = 0, factors[1] * 8.948e-06 * list_product(factors[3:]), weight)) AS mono_mean_weight
FROM (SELECT DISTINCT run_name, split, batch_no, unnest([0, 1, 2, 3, 4]) AS label FROM split_scores)
LEFT JOIN split_scores USING (run_name, split, batch_no, label)
GROUP BY ALL
