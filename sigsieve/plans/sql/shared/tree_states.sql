WITH entries AS (SELECT file_id, file_path, damaged, unnest(trees) AS entry FROM ntuple_files),
listed AS (
    SELECT file_id, file_path, damaged, entry.tree_name, flatten(list(entry.added_branches)) AS branches
    FROM entries WHERE entry.tree_name IS NOT NULL GROUP BY ALL),
models AS (
    SELECT model_name, kind, IF(kind = 'net', 'NN_' || replace(piece, '.', '_'), piece) AS prefix
    FROM (SELECT *, replace(string_split(regexp_replace(run_dir, '/$', ''), '/')[-1], ':', '_') AS piece
          FROM stored_models)),
counts AS (SELECT file_id, tree_name, count(*) AS n FROM collisions GROUP BY ALL)
SELECT model_name, file_id, file_path, tree_name, prefix, coalesce(n, 0) AS n_entries,
       CASE WHEN kind = 'net' AND file_id NOT IN (SELECT file_id FROM listed WHERE tree_name = 'Nominal')
                THEN 'no_nominal'
            WHEN n IS NULL THEN 'empty'
            WHEN len(list_filter(branches, lambda branch: contains(branch, prefix))) > 0 THEN 'already_scored'
            WHEN damaged THEN 'unreadable' ELSE 'score' END AS status
FROM (SELECT *, unnest((SELECT list(models) FROM models), recursive := true) FROM listed)
LEFT JOIN counts USING (file_id, tree_name)
