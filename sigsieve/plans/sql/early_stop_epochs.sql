WITH steps AS (
    SELECT *, loss < least(lowest_before, 100) AS improves, unnest([5, 100]) AS patience
    FROM counted_steps WHERE kind = 'net'),
counters AS (
    SELECT *, place - max(IF(improves, place, 0)) OVER (PARTITION BY training_id, patience ORDER BY place) AS idle
    FROM steps),
ends AS (
    SELECT training_id, patience, max(idle) > patience AS stopped,
           coalesce(min(step_no) FILTER (idle > patience), max(step_no)) AS last_step
    FROM counters GROUP BY training_id, patience)
SELECT training_id, patience, stopped, last_step,
       max(step_no) FILTER (improves) AS best_step, min(loss) FILTER (improves) AS best_loss
FROM ends JOIN steps USING (training_id, patience) WHERE step_no <= last_step GROUP BY ALL
