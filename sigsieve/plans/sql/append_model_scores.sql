WITH scores AS (
    SELECT row_id, model_name, probs[1]::FLOAT AS score
    FROM collisions JOIN tree_states USING (file_id, tree_name) JOIN boosted_probs USING (model_name, row_id)
    WHERE NOT pinned AND status = 'score')
SELECT row_id, file_id, tree_name, max(score) FILTER (model_name = 'bdt_main') AS main_score,
       max(score) FILTER (model_name = 'bdt_untagged') AS untagged_score
FROM collisions LEFT JOIN scores USING (row_id) GROUP BY ALL
