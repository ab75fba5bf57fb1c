SELECT run_name, split, count(*) AS n_events,
       sum(IF(predicted = label, 0, weight)) / nullif(sum(weight), 0) AS error,
       -sum(weight * ln(greatest(probs[label + 1]::DOUBLE, 1e-16))) / nullif(sum(weight), 0) AS log_loss,
       sum(IF((score > 0.5) = (label = 0), 0, weight)) / nullif(sum(weight), 0) AS binary_error,
       -sum(weight * ln(greatest(IF(label = 0, score, 1 - score), 1e-16))) / nullif(sum(weight), 0) AS binary_log_loss
FROM split_scores GROUP BY ALL
