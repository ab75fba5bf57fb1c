SELECT row_id, sample_name, entry_no, label, list(z ORDER BY position) AS features, weight
FROM (SELECT *, (x - avg(x) OVER whole) / coalesce(nullif(stddev_pop(x) OVER whole, 0), 1) AS z
      FROM (SELECT *, unnest(raw) AS x, generate_subscripts(raw, 1) AS position
            FROM training_events WHERE entry_no < 10000)
      WINDOW whole AS (PARTITION BY position))
GROUP BY ALL
