SELECT *, m1 - m2 AS dm
FROM (SELECT *, TRY_CAST(split_part(sample_name, '_', 3) AS DOUBLE) AS m1,
             TRY_CAST(split_part(sample_name, '_', 4) AS DOUBLE) AS m2
      FROM sample_registry
      WHERE regexp_full_match(sample_name, '[^_]*_[^_]*_[0-9]+(\.[0-9]+)?_[0-9]+(\.[0-9]+)?(_.*)?'))
