WITH fields AS (
    SELECT list_id, unnest(regexp_extract_all(rtrim(split_part(csv_text, chr(10), 1), chr(13)), '("[^"]*")+|[^,]+'))
               AS field
    FROM file_lists),
paths AS (SELECT DISTINCT list_id, IF(field[1] = '"', replace(field[2:-2], '""', '"'), field) AS file_path FROM fields),
nominal AS (SELECT file_id, status FROM tree_states WHERE model_name = 'bdt_untagged' AND tree_name = 'Nominal'),
means AS (
    SELECT file_id, count(*) AS n, avg(probs[1]) AS mean_score
    FROM collisions JOIN boosted_probs USING (row_id) JOIN nominal USING (file_id)
    WHERE model_name = 'bdt_untagged' AND tree_name = 'Nominal' AND status = 'score' GROUP BY ALL)
SELECT list_id, file_path,
       CASE WHEN file_id IS NULL THEN 'unknown' WHEN status = 'score' THEN 'scored' ELSE coalesce(status,
       'empty') END AS status,
       coalesce(n, 0) AS n_scored, mean_score
FROM paths LEFT JOIN ntuple_files USING (file_path) LEFT JOIN nominal USING (file_id) LEFT JOIN means USING (file_id)
WHERE file_path != ''
