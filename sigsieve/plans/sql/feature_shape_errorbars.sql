WITH ranges AS (
    SELECT split, side, count(*) AS total, IF(min(m_bb) = max(m_bb), 0.5, 0) AS margin,
           min(m_bb) - margin AS low, max(m_bb) + margin AS high
    FROM training_events GROUP BY split, side),
counts AS (
    SELECT split, side, least(floor(10 * (m_bb - low) / (high - low)), 9)::INT + 1 AS bin, count(*) AS n
    FROM training_events JOIN ranges USING (split, side) GROUP BY ALL)
SELECT split, side, bin, low + (bin - 0.5) * width AS centre, width / 2 AS x_error, coalesce(n, 0) AS n_events,
       n_events / (total * width) AS density, sqrt(n_events) / (total * width) AS y_error
FROM (SELECT *, (high - low) / 10 AS width, unnest(range(1, 11))::INT AS bin FROM ranges)
LEFT JOIN counts USING (split, side, bin)
