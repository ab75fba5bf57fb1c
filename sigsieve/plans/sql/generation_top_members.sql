SELECT search_id, generation, (row_number() OVER (rivals ORDER BY fitness DESC, member_no))::INT AS place,
       member_no, fitness,
       count(*) OVER rivals AS n_evaluated,
       drop_variables, lam, alpha, max_depth, gamma, eta, min_child_weight, colsample_bytree, n_rounds
FROM rated_members WINDOW rivals AS (PARTITION BY search_id, generation) QUALIFY place <= 3
