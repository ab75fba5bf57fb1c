WITH counts AS (
    SELECT feature, label, split, least(floor(z * 20), 19)::INT + 1 AS bin, count(*) AS n
    FROM training_values WHERE z BETWEEN 0 AND 1 GROUP BY ALL),
bins AS (
    SELECT *, unnest(range(1, 21))::INT AS bin
    FROM (SELECT *, unnest(['train', 'test']) AS split
          FROM (SELECT feature, unnest([0, 1]) AS label FROM feature_names)))
SELECT feature, label, split, bin, coalesce(n, 0) AS n_events,
       20 * coalesce(n, 0) / sum(n) OVER (PARTITION BY feature, label, split) AS density
FROM bins LEFT JOIN counts USING (feature, label, split, bin)
