WITH last_per_mass AS (
    SELECT file_path, mass, arg_max(value, line_no) AS value FROM result_values WHERE mass IS NOT NULL GROUP BY ALL),
reaches AS (
    SELECT file_path AS results_path, count(*) AS n, sum(mass * value ORDER BY mass) AS reach
    FROM last_per_mass GROUP BY ALL),
p_values AS (
    SELECT file_path AS results_path, min(value) AS min_p_value
    FROM result_values WHERE metric = 'p_value' GROUP BY ALL)
SELECT search_members.*, results_path, min_p_value, coalesce(n, 0)::INT AS n_masses,
       IF(min_p_value < 0.2, 0, coalesce(reach, 0)) AS fitness
FROM search_members JOIN finished_logs USING (log_path)
LEFT JOIN reaches USING (results_path) LEFT JOIN p_values USING (results_path)
WHERE results_path IN (SELECT file_path FROM log_lines)
