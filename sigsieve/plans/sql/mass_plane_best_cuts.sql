WITH above AS (
    SELECT *, IF(score >= cut_pct / 100, 139000 * weight, 0) AS term
    FROM (SELECT row_id, sample_name, label, score, weight, unnest(range(50, 100))::INT AS cut_pct
          FROM main_scored WHERE is_nominal)),
signal AS (
    SELECT sample_name, cut_pct, sum(term ORDER BY row_id) AS s, sum(term * term ORDER BY row_id) AS s2
    FROM above WHERE label = 0 GROUP BY ALL),
background AS (
    SELECT cut_pct, sum(term ORDER BY row_id) AS b, sum(term * term ORDER BY row_id) AS b2
    FROM above WHERE label > 0 GROUP BY ALL)
SELECT sample_name, m1, m2, cut_pct, s, b,
       sqrt(2 * ((s + b) * ln(1 + s * b / (b * b + (s + b) * v)) - b * b / v * ln(1 + v * s / (b * (b + v))))) AS z
FROM (SELECT *, s2 + b2 + (0.3 * b) ** 2 AS v FROM signal JOIN background USING (cut_pct) WHERE s > 0 AND b > 0)
JOIN massive_samples USING (sample_name)
QUALIFY row_number() OVER (PARTITION BY sample_name ORDER BY z DESC, cut_pct DESC) = 1
