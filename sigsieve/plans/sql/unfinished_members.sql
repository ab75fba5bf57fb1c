SELECT log_path, member_id,
       CASE WHEN log_path NOT IN (SELECT file_path FROM log_lines) THEN 'no_log'
            WHEN log_path NOT IN (SELECT log_path FROM finished_logs) THEN 'not_done' ELSE 'no_results' END AS reason
FROM search_members WHERE member_id NOT IN (SELECT member_id FROM rated_members)
UNION ALL
SELECT DISTINCT file_path, NULL, 'no_member'
FROM log_lines WHERE suffix(file_path, '.out') AND file_path NOT IN (SELECT log_path FROM search_members)
