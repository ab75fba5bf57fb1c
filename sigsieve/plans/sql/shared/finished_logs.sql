SELECT file_path AS log_path,
       trim(regexp_extract(arg_min(line_text, line_no), '(?s)Done, output saved to (.*)', 1),
            ' ' || chr(9) || chr(13) || chr(10)) || '/results.txt' AS results_path
FROM log_lines WHERE contains(line_text, 'Done, output saved to ') GROUP BY file_path
