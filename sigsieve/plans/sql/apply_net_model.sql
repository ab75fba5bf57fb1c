SELECT row_id, file_id, tree_name, probs[1]::FLOAT AS score_signal, probs[2]::FLOAT AS score_ttbar,
       probs[3]::FLOAT AS score_st, probs[4]::FLOAT AS score_w, probs[5]::FLOAT AS score_other
FROM collisions JOIN tree_states USING (file_id, tree_name) LEFT JOIN net_probs USING (model_name, row_id)
WHERE model_name = 'net_main' AND status = 'score'
