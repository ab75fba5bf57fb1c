SELECT model_name, pinned, row_id, list(p ORDER BY class_no) AS probs
FROM (SELECT *, exp(margin) / sum(exp(margin)) OVER (PARTITION BY model_name, pinned, row_id ORDER BY class_no
                                                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS p
      FROM (SELECT model_name, pinned, row_id, class_no, sum(leaf_value ORDER BY round_no) AS margin
            FROM reached_leaves GROUP BY ALL))
GROUP BY ALL
