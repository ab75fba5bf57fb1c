SELECT row_id, (max(probs[1]) FILTER (NOT pinned))::FLOAT AS score,
       (max(probs[1]) FILTER (pinned))::FLOAT AS constant_score
FROM boosted_probs WHERE model_name = 'bdt_main' GROUP BY ALL
