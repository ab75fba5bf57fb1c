SELECT *, IF(label > 0, unit_weight,
             unit_weight * sum(IF(label > 0, unit_weight, 0)) OVER (PARTITION BY split)
                         / nullif(sum(IF(label = 0, unit_weight, 0)) OVER (PARTITION BY split), 0)) AS balanced_weight
FROM (SELECT row_id, label, split, weight,
             weight / coalesce(nullif(sqrt(sum(weight * weight) OVER (PARTITION BY split)), 0), 1) AS unit_weight
      FROM training_events)
