WITH signal AS (
    SELECT sample_name, m1, m2 FROM massive_samples
    WHERE kind = 'signal' AND contains(sample_name, 'Truth') AND dm >= 150 AND m1 <= 550),
chosen AS (
    SELECT row_id, sample_name, IF(m1 IS NULL, label, 0) AS label, m1, m2, weight,
           unnest(raw) AS x, generate_subscripts(raw, 1) AS position
    FROM preselected LEFT JOIN signal USING (sample_name)
    WHERE is_nominal AND (m1 IS NOT NULL OR preselected.label BETWEEN 1 AND 4))
SELECT row_id, sample_name, label, m1, m2, list(z ORDER BY position) AS features, weight
FROM (SELECT *, (x - avg(x) OVER whole) / coalesce(nullif(stddev_pop(x) OVER whole, 0), 1) AS z
      FROM chosen WINDOW whole AS (PARTITION BY position))
GROUP BY ALL
