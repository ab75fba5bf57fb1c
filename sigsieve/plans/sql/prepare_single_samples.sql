SELECT row_id, sample_name, 0 AS label, inputs AS features, weight
FROM preselected JOIN model_inputs USING (row_id)
WHERE is_nominal AND model_name = 'bdt_main' AND NOT pinned
  AND sample_name IN ('C1N2_Wh_300.0_150.0', 'C1N2_Wh_350.0_200.0', 'C1N2_WhTruth_350.0_200.0',
  'C1N2_WhTruth_300.0_150.0')
