SELECT *, list_product(factors) AS weight, probs[1]::DOUBLE AS score, IF(label = 0, 'signal', 'background') AS side,
       list_position(probs, list_max(probs)) - 1 AS predicted,
       CASE WHEN probs[1] BETWEEN 0 AND 1 THEN least(floor(probs[1]::DOUBLE * 50), 49)::INT + 1 END AS fine_bin,
       least(greatest(floor(probs[1]::DOUBLE * 20), -1), 20)::INT + 1 AS flow_bin
FROM scored_events
WHERE label BETWEEN 0 AND 4
  AND len(factors) = 11 AND len(list_filter(factors, lambda x: isfinite(x))) = 11
  AND len(probs) = 5 AND len(list_filter(probs, lambda x: isfinite(x))) = 5
