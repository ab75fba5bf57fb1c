SELECT file_id, tree_name, count(*) AS n_rows, count(DISTINCT row_id) AS n_distinct,
       sum(probs[1]::FLOAT::DOUBLE) AS sum_score
FROM collisions JOIN tree_states USING (file_id, tree_name) JOIN boosted_probs USING (model_name, row_id)
WHERE model_name = 'bdt_main' AND NOT pinned AND status = 'score'
GROUP BY ALL
