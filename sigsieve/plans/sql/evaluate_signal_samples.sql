WITH bins AS (
    SELECT *, unnest(range(52))::INT AS bin
    FROM (SELECT unnest(['SM', 'C1N2_Wh_300.0_150.0', 'C1N2_Wh_350.0_200.0', 'C1N2_Wh_400.0_250.0',
                         'C1N2_Wh_450.0_300.0']) AS series)),
events AS (
    SELECT IF(label BETWEEN 1 AND 4, 'SM', sample_name) AS series,
           greatest(floor(probs[1] * 100) - 49, 0)::INT AS bin, 139000 * weight AS term
    FROM preselected JOIN net_probs USING (row_id) WHERE is_nominal AND model_name = 'net_main')
SELECT series, bin, count(term) AS n_events, coalesce(sum(term), 0) AS expected,
       coalesce(sqrt(sum(term * term)), 0) AS error
FROM bins LEFT JOIN events USING (series, bin) GROUP BY ALL
