WITH events AS (
    SELECT run_name, split, batch_no, -ln(greatest(probs[label + 1]::DOUBLE, 1e-16)) AS loss,
           coalesce(count(*) FILTER (split = 'train') OVER (PARTITION BY run_name)
                    / nullif(count(*) FILTER (split = 'train') OVER (PARTITION BY run_name, label), 0), 0) AS reweight,
           avg(weight) OVER (PARTITION BY run_name, split, batch_no, label) AS mean_weight
    FROM split_scores)
SELECT run_name, split, count(*) AS n_batches, avg(plain) AS plain_loss, avg(reweighted) AS reweighted_loss,
       avg(weighted) AS batch_weighted_loss
FROM (SELECT run_name, split, batch_no, avg(loss) AS plain,
             sum(reweight * loss) / nullif(sum(reweight), 0) AS reweighted,
             sum(mean_weight * loss) / nullif(sum(mean_weight), 0) AS weighted
      FROM events GROUP BY ALL)
GROUP BY ALL
