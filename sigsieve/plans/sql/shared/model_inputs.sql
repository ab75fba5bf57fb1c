-- The standardised inputs of every model for every collision. For bdt_main there is a second, pinned set, in which the
-- tag grades are 5.
WITH inputs AS (
    SELECT model_name, unnest(input_names) AS feature, unnest(means) AS mean, unnest(scales) AS scale,
           generate_subscripts(input_names, 1) AS input_no
    FROM stored_models),
variants AS (SELECT *, unnest(IF(model_name = 'bdt_main', [false, true], [false])) AS pinned FROM inputs)
SELECT model_name, pinned, row_id,
       list((IF(pinned AND suffix(feature, '_quantile'), 5, x) - mean) / scale ORDER BY input_no) AS inputs
FROM (SELECT row_id, unnest(raw) AS x, generate_subscripts(raw, 1) AS position FROM listed_collisions)
JOIN feature_names USING (position) JOIN variants USING (feature)
GROUP BY ALL
