SELECT row_id, sample_name, label, features, factors, weight
FROM training_events
JOIN (SELECT row_id, list(z ORDER BY position) AS features FROM training_values GROUP BY ALL) USING (row_id)
