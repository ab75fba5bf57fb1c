WITH counts AS (
    SELECT split, label, IF(label = 0, 'signal', 'background') AS side, count(row_id) AS n_events
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS label FROM (SELECT unnest(['train', 'test']) AS split))
    LEFT JOIN training_events USING (split, label)
    GROUP BY ALL)
SELECT split, label, side, n_events, (sum(n_events) OVER (PARTITION BY split, side))::BIGINT AS n_side, reweight
FROM counts
JOIN (SELECT label, sum(n_events) OVER () / nullif(n_events, 0) AS reweight
      FROM counts WHERE split = 'train') USING (label)
