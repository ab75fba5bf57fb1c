WITH singles AS (SELECT * FROM usable_scores WHERE split = 'single'),
background AS (SELECT run_name, fine_bin, sum(139000 * weight) AS total FROM split_scores WHERE label > 0 GROUP BY ALL)
SELECT run_name, sample_name, fine_bin AS bin, count(score) AS n_events,
       coalesce(sum(139000 * weight), 0) AS signal_expected,
       coalesce(max(total), 0) AS background_expected
FROM (SELECT *, unnest(range(1, 51))::INT AS fine_bin FROM (SELECT DISTINCT run_name, sample_name FROM singles))
LEFT JOIN singles USING (run_name, sample_name, fine_bin) LEFT JOIN background USING (run_name, fine_bin)
GROUP BY ALL
