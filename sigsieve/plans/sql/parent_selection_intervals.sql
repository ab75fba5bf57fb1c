SELECT *, coalesce(sum(fitness) OVER (rivals ORDER BY member_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       0) AS range_from,
       range_from + fitness AS range_to, fitness / nullif(sum(fitness) OVER rivals, 0) AS chance
FROM (SELECT search_id, generation, member_no, greatest(fitness, 0) AS fitness FROM rated_members)
WINDOW rivals AS (PARTITION BY search_id, generation)
