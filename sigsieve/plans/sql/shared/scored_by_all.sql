SELECT model_name, label, split, side, probs
FROM training_events
JOIN (SELECT model_name, row_id, probs FROM boosted_probs WHERE NOT pinned
      UNION ALL SELECT * FROM net_probs) USING (row_id)
