WITH RECURSIVE units AS MATERIALIZED (
    SELECT model_name, layer_no, layer_no = n_layers AS is_last,
           unnest(layer.weights) AS weights, unnest(layer.bias) AS bias, generate_subscripts(layer.bias, 1) AS unit_no
    FROM (SELECT model_name, len(layers) AS n_layers,
                 unnest(layers) AS layer, generate_subscripts(layers, 1) AS layer_no
          FROM stored_models)),
forward AS (
    SELECT model_name, row_id, 1::BIGINT AS layer_no, false AS is_done, inputs
    FROM model_inputs WHERE len(list_filter(inputs, lambda x: isfinite(x))) = len(inputs)
    UNION ALL
    SELECT model_name, row_id, layer_no + 1, is_last, list(IF(is_last, output, greatest(output, 0)) ORDER BY unit_no)
    FROM (SELECT model_name, row_id, layer_no, is_last, unit_no, bias + list_dot_product(weights, inputs) AS output
          FROM forward JOIN units USING (model_name, layer_no))
    GROUP BY ALL)
SELECT model_name, row_id, list_transform(odds, lambda x: x / list_sum(odds)) AS probs
FROM (SELECT *, list_transform(inputs, lambda x: exp(x - list_max(inputs))) AS odds FROM forward WHERE is_done)
