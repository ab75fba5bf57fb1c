-- Z² is the integral over t from 0 to s of 2 ln(1 + tb / (b² + (t + b)σ²)). Where s is small beside b, the closed
-- form cancels, and three-point Gauss quadrature of that integral is used instead.
WITH cuts AS (SELECT *, unnest(range(50, 100))::INT AS cut_pct FROM usable_scores),
above AS (SELECT *, IF(score >= cut_pct / 100, 139000 * weight, 0) AS term FROM cuts),
signal AS (
    SELECT run_name, sample_name, cut_pct, sum(term) AS s, sqrt(sum(term * term)) AS s_error
    FROM above WHERE split = 'single' GROUP BY ALL),
background AS (
    SELECT run_name, cut_pct, sum(term) AS total, sqrt(sum(term * term)) AS error
    FROM above WHERE split IN ('train', 'test') AND label > 0 GROUP BY ALL),
yields AS (
    SELECT run_name, sample_name, cut_pct, s, coalesce(total, 0) AS b, s_error, coalesce(error, 0) AS b_error,
           sqrt(s_error ** 2 + b_error ** 2 + (0.3 * b) ** 2) AS total_error
    FROM signal LEFT JOIN background USING (run_name, cut_pct)),
conventions AS (
    SELECT *, unnest([false, true]) AS is_scaled, unnest([total_error, total_error * b]) AS sigma FROM yields),
squared AS (
    SELECT *, IF(b = 0, 0.01, b) AS c, IF(sigma = 0, 0.01, sigma) ** 2 AS v,
           2 * TRY(IF(abs(s) < 0.01 * c,
                      s * list_dot_product([5 / 18, 8 / 18, 5 / 18], list_transform(
                          [s * (0.5 - sqrt(0.15)), s * 0.5, s * (0.5 + sqrt(0.15))],
                          lambda t: 2 * atanh(t * c / (2 * (c * c + (t + c) * v) + t * c)))),
                      (s + c) * 2 * atanh(s * c / (2 * (c * c + (s + c) * v) + s * c))
                          - c * c / v * 2 * atanh(v * s / (2 * c * (c + v) + v * s)))) AS z2
    FROM conventions)
SELECT run_name, sample_name, cut_pct, s, b, s_error, b_error, total_error,
       max(z) FILTER (NOT is_scaled) AS z_absolute, max(z) FILTER (is_scaled) AS z_scaled
FROM (SELECT *, IF(isfinite(z2) AND z2 > 0, sqrt(z2), 0) AS z FROM squared)
GROUP BY ALL
