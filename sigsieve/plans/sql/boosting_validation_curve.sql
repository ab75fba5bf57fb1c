WITH margins AS (
    SELECT row_id, round_no, class_no, sum(leaf_value) OVER (PARTITION BY row_id, class_no ORDER BY round_no) AS margin
    FROM reached_leaves WHERE model_name = 'bdt_main' AND NOT pinned),
staged AS (SELECT row_id, round_no, list(exp(margin) ORDER BY class_no) AS odds FROM margins GROUP BY ALL)
SELECT round_no, split, count(*) AS n_events,
       sum(IF(list_position(odds, list_max(odds)) = label + 1, 0, weight)) / nullif(sum(weight), 0) AS error,
       -sum(weight * ln(greatest(odds[label + 1] / list_sum(odds), 1e-16))) / nullif(sum(weight), 0) AS log_loss
FROM training_events JOIN staged USING (row_id) GROUP BY ALL
