SELECT *, (row_number() OVER (PARTITION BY model_name ORDER BY mean_gain DESC NULLS LAST, feature))::INT AS gain_rank
FROM (SELECT model_name, feature, count(node_no) AS n_splits,
             avg(gain) FILTER (isfinite(gain)) AS mean_gain, avg(cover) FILTER (isfinite(cover)) AS mean_cover
      FROM (SELECT DISTINCT model_name, unnest(input_names) AS feature FROM stored_models WHERE kind = 'boosted')
      LEFT JOIN tree_nodes USING (model_name, feature)
      GROUP BY ALL)
