-- One row per training event and feature, raw as x and standardised as z.
SELECT *, (x - avg(x) OVER whole) / coalesce(nullif(stddev_pop(x) OVER whole, 0), 1) AS z
FROM (SELECT row_id, label, split, unnest(raw) AS x, generate_subscripts(raw, 1) AS position FROM training_events)
JOIN feature_names USING (position)
WINDOW whole AS (PARTITION BY feature)
