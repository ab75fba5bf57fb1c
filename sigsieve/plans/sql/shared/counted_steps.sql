-- The record that counts for each step, with the step's place in its training and the lowest loss before it.
SELECT *, row_number() OVER steps AS place,
       min(loss) OVER (steps ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS lowest_before
FROM (SELECT training_id, kind, step_no, IF(isfinite(test_loss), test_loss, NULL) AS loss
      FROM loss_history
      QUALIFY row_number() OVER (PARTITION BY training_id, kind, step_no ORDER BY logged_at DESC, loss NULLS LAST) = 1)
WINDOW steps AS (PARTITION BY training_id, kind ORDER BY step_no)
