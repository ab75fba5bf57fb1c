WITH counts AS (
    SELECT model_name, side, least(floor(probs[1] * 20), 19) AS bin,
           count(*) FILTER (split = 'train') AS a, count(*) FILTER (split = 'test') AS b
    FROM scored_by_all GROUP BY ALL),
densities AS (
    SELECT *, 20 * a / sum(a) OVER whole AS x, 20 * b / sum(b) OVER whole AS y
    FROM counts WINDOW whole AS (PARTITION BY model_name, side) QUALIFY a > 0 AND b > 0)
SELECT *, greatest(signal_distance, background_distance) > threshold AS overtrained
FROM (SELECT model_name, (SELECT max(distance) FROM input_shape_gaps) AS threshold,
             sum(IF(side = 'signal', (x - y) ** 2 / (x + y), 0)) AS signal_distance,
             sum(IF(side = 'background', (x - y) ** 2 / (x + y), 0)) AS background_distance
      FROM stored_models LEFT JOIN densities USING (model_name) GROUP BY model_name)
