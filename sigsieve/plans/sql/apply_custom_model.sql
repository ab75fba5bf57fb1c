SELECT row_id, probs, (list_position(probs, list_max(probs)) - 1)::INT AS predicted
FROM collisions LEFT JOIN (SELECT * FROM net_probs WHERE model_name = 'net_linear') USING (row_id)
