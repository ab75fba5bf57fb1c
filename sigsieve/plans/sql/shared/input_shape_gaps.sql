SELECT feature, label, (count(*) FILTER (x > 0 AND y > 0))::INT AS n_bins,
       coalesce(sum((x - y) ** 2 / (x + y)) FILTER (x > 0 AND y > 0), 0) AS distance
FROM (SELECT feature, label, bin, max(density) FILTER (split = 'train') AS x, max(density) FILTER (split = 'test') AS y
      FROM input_bins GROUP BY ALL)
GROUP BY ALL
