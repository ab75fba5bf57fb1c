WITH steps AS (SELECT *, loss < coalesce(lowest_before, 'inf') AS improves FROM counted_steps WHERE kind = 'boosted'),
counters AS (
    SELECT *, place - max(IF(improves, place, 0)) OVER (PARTITION BY training_id ORDER BY place) AS idle FROM steps),
ends AS (
    SELECT training_id, max(idle) >= 5 AS stopped, coalesce(min(step_no) FILTER (idle = 5), max(step_no)) AS last_step
    FROM counters GROUP BY training_id)
SELECT training_id, stopped, last_step, max(step_no) FILTER (improves AND step_no <= last_step) AS best_step,
       min(loss) FILTER (improves AND step_no <= last_step) AS best_loss,
       count(*) FILTER (step_no > last_step) AS n_saved
FROM ends JOIN steps USING (training_id) GROUP BY ALL
