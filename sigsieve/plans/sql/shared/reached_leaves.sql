WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT tree_nodes.*, list_position(input_names, feature) AS input_no
    FROM tree_nodes JOIN stored_models USING (model_name)),
walk AS (
    SELECT model_name, pinned, row_id, round_no, class_no, node_no
    FROM model_inputs JOIN nodes USING (model_name) WHERE node_no = 0
    UNION ALL
    SELECT model_name, pinned, row_id, round_no, class_no,
           CASE WHEN isfinite(inputs[input_no]) IS NOT TRUE THEN missing_node
                WHEN inputs[input_no] < threshold THEN yes_node ELSE no_node END
    FROM walk JOIN nodes USING (model_name, round_no, class_no, node_no)
              JOIN model_inputs USING (model_name, pinned, row_id)
    WHERE feature IS NOT NULL)
SELECT model_name, pinned, row_id, round_no, class_no, leaf_value
FROM walk JOIN nodes USING (model_name, round_no, class_no, node_no) WHERE feature IS NULL
