WITH events AS (SELECT * FROM main_scored WHERE is_nominal),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY split ORDER BY score)
              + (count(*) OVER (PARTITION BY split, score) - 1) / 2 AS place
    FROM events),
bins AS (
    SELECT side, floor(score * 20) AS bin,
           sum(IF(split = 'train', weight, 0)) AS a, sum(IF(split = 'test', weight, 0)) AS b
    FROM events WHERE score < 1 GROUP BY ALL),
gaps AS (
    SELECT side, abs(sum(a) OVER (whole ORDER BY bin) / nullif(sum(a) OVER whole, 0)
                     - sum(b) OVER (whole ORDER BY bin) / nullif(sum(b) OVER whole, 0)) AS gap
    FROM bins WINDOW whole AS (PARTITION BY side)),
figures AS (
    SELECT 'error' AS metric, split AS scope,
           sum(IF(list_position(probs, list_max(probs)) = label + 1, 0, weight)) / nullif(sum(weight), 0) AS value
    FROM events GROUP BY split
    UNION ALL
    SELECT 'log_loss', split, -sum(weight * ln(greatest(probs[label + 1], 1e-16))) / nullif(sum(weight), 0)
    FROM events GROUP BY split
    UNION ALL
    SELECT 'signal_auc', split,
           (avg(place) FILTER (label = 0) - (count(*) FILTER (label = 0) + 1) / 2)
               / nullif(count(*) FILTER (label > 0), 0)
    FROM ranked GROUP BY split
    UNION ALL
    SELECT 'ks_distance', side, max(gap) FROM gaps GROUP BY side)
SELECT metric, scope, value
FROM (SELECT *, unnest(IF(metric = 'ks_distance', ['signal', 'background'], ['train', 'test'])) AS scope
      FROM (SELECT unnest(['error', 'log_loss', 'signal_auc', 'ks_distance']) AS metric))
LEFT JOIN figures USING (metric, scope)
