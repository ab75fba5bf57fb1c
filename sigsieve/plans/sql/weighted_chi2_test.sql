-- The p-value integrates the density of the square root of a chi-square variable by Simpson's rule.
WITH bins AS (
    SELECT run_name, side, bin,
           sum(IF(is_shown AND split = 'train', content, 0)) AS a,
           sum(IF(is_shown AND split = 'train', squares, 0)) AS u,
           sum(IF(is_shown AND split = 'test', content, 0)) AS b, sum(IF(is_shown AND split = 'test', squares, 0)) AS v
    FROM ranged_bins GROUP BY ALL),
totals AS (SELECT run_name, side, sum(a) AS ta, sum(b) AS tb FROM bins GROUP BY ALL),
tests AS (
    SELECT run_name, side, sum((tb * a - ta * b) ** 2 / (ta * ta * v + tb * tb * u)) AS chi2, count(*)::INT - 1 AS ndf
    FROM bins JOIN totals USING (run_name, side) WHERE u + v > 0 AND ta > 0 AND tb > 0
    GROUP BY run_name, side HAVING ndf > 0),
tails AS (
    SELECT run_name, side, chi2, ndf,
           sum(IF(i = 0, 1, 2 + 2 * (i % 2)) * r ** (ndf - 1) * exp(-r * r / 2)) / 15000
               / (2 ** (ndf / 2 - 1) * gamma(ndf / 2)) AS p
    FROM (SELECT *, sqrt(chi2) + i / 5000 AS r FROM (SELECT *, unnest(range(75000)) AS i FROM tests))
    GROUP BY run_name, side, chi2, ndf)
SELECT run_name, side, chi2, ndf, IF(p < 1e-300, 0, p) AS p_value FROM totals LEFT JOIN tails USING (run_name, side)
