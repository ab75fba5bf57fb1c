SELECT sample_name, IF(contains(sample_name, 'Truth'), 'truth', 'reco') AS level, m1, m2, dm,
       (row_number() OVER (PARTITION BY level ORDER BY sample_no))::INT AS place,
       (SELECT count(*) FROM collisions c WHERE c.sample_name = s.sample_name AND tree_name = nominal_tree) AS n_entries
FROM massive_samples s
WHERE kind = 'signal' AND ((dm <= 200 AND m1 >= 300) OR m2 = 0)
