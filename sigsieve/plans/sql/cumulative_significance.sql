SELECT run_name, sample_name, sqrt(sum(z_absolute ** 2)) AS z_absolute, sqrt(sum(z_scaled ** 2)) AS z_scaled
FROM cut_significances WHERE cut_pct >= 97 GROUP BY ALL
