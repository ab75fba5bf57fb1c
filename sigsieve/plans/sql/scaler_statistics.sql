SELECT fit_on, scopes.feature, count(x) AS n_events, avg(x) AS mean, IF(min(x) = max(x), 1, stddev_pop(x)) AS scale
FROM (SELECT feature, unnest(['all', 'train']) AS fit_on FROM feature_names) scopes
LEFT JOIN (SELECT *, unnest(['all', split]) AS fit_on FROM training_values) USING (feature, fit_on)
GROUP BY ALL
