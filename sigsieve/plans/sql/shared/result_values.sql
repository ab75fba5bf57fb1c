WITH texts AS (
    SELECT DISTINCT file_path, line_no,
           IF(contains(line_text, 'PValue'), 'p_value', 'significance') AS metric,
           IF(contains(line_text, 'PValue'),
              [regexp_extract(line_text, '([^ \t\r\n]*)[ \t\r\n]*$', 1)],
              [regexp_extract(line_text, '(?s):[ \t\r\n]*(.*?)[ \t\r\n]*$', 1),
               regexp_extract(line_text, 'Wh_([^_]*)_', 1)]) AS words
    FROM log_lines
    WHERE suffix(file_path, '/results.txt') AND regexp_matches(line_text, 'PValue|significance'))
SELECT file_path, line_no, metric, TRY_CAST(words[2] AS DOUBLE) AS mass, TRY_CAST(words[1] AS DOUBLE) AS value
FROM texts
WHERE words = list_filter(words, lambda word: regexp_full_match(word, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                              AND isfinite(TRY_CAST(word AS DOUBLE)))
