WITH cases AS (
    SELECT model_name, split, label, list_position(probs, list_max(probs)) - 1 AS predicted,
           unnest(probs) AS value, unnest([0, 1, 2, 3, 4]) AS class_no
    FROM scored_by_all),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_name, split, class_no ORDER BY value)
              + (count(*) OVER (PARTITION BY model_name, split, class_no, value) - 1) / 2 AS place
    FROM cases),
classes AS (
    SELECT *, unnest([0, 1, 2, 3, 4]) AS class_no
    FROM (SELECT model_name, unnest(['train', 'test']) AS split FROM stored_models))
SELECT model_name, split, class_no, count(*) FILTER (label = class_no) AS n_positive,
       count(*) FILTER (label != class_no) AS n_negative, count(*) FILTER (predicted = class_no) AS n_predicted,
       (avg(place) FILTER (label = class_no) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
FROM classes LEFT JOIN ranked USING (model_name, split, class_no)
GROUP BY model_name, split, class_no
