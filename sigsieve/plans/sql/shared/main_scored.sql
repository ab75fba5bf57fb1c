SELECT preselected.*, probs, probs[1] AS score
FROM preselected JOIN boosted_probs USING (row_id)
WHERE model_name = 'bdt_main' AND NOT pinned AND label BETWEEN 0 AND 4
