WITH shares AS (
    SELECT sample_name, tree_name, is_nominal, count(*) AS n_events, sum(139000 * weight) AS expected,
           sum(IF(score >= 0.5, 139000 * weight, 0)) AS expected_pass, expected_pass / nullif(expected, 0) AS efficiency
    FROM main_scored GROUP BY sample_name, tree_name, is_nominal)
SELECT sample_name, tree_name, n_events, expected, expected_pass, efficiency, efficiency / nullif(nominal, 0) AS ratio
FROM shares LEFT JOIN (SELECT sample_name, efficiency AS nominal FROM shares WHERE is_nominal) USING (sample_name)
