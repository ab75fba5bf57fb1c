WITH singles AS (SELECT * FROM usable_scores WHERE split = 'single'),
shapes AS (
    SELECT run_name, sample_name, fine_bin AS bin,
           50 * coalesce(sum(weight), 0) / nullif(sum(sum(weight)) OVER (PARTITION BY run_name, sample_name),
           0) AS density
    FROM (SELECT *, unnest(range(1, 51))::INT AS fine_bin FROM (SELECT DISTINCT run_name, sample_name FROM singles))
    LEFT JOIN singles USING (run_name, sample_name, fine_bin)
    GROUP BY run_name, sample_name, fine_bin)
SELECT truth.run_name, truth.sample_name AS truth_sample, reco.sample_name AS reco_sample, truth.bin,
       truth.density AS truth_density, reco.density AS reco_density
FROM shapes truth JOIN shapes reco
  ON reco.run_name = truth.run_name AND reco.bin = truth.bin AND reco.sample_name = replace(truth.sample_name, 'Truth',
  '')
WHERE contains(truth.sample_name, 'Truth')
