SELECT run_name, split, side, bin, x_min, x_max, content, sqrt(squares) AS error,
       content / nullif(sum(content) FILTER (is_shown) OVER (PARTITION BY run_name, split, side), 0) AS normalised
FROM ranged_bins
