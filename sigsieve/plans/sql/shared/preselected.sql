-- Complete collisions of registered samples, in any tree, that pass the training region.
SELECT row_id, sample_name, tree_name, entry_no, m_bb, raw, factors, kind, label,
       tree_name = nominal_tree AS is_nominal,
       list_product(factors) AS weight,
       IF(event_number % 5 = 0, 'test', 'train') AS split,
       IF(label = 0, 'signal', 'background') AS side
FROM listed_collisions JOIN sample_registry USING (sample_name)
WHERE len(list_filter(raw || factors, lambda x: isfinite(x))) = 46
  AND etmiss > 170 AND m_t >= 20 AND m_bb > 45 AND metsig_new > 5
