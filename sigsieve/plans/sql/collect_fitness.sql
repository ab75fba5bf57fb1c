SELECT member_id, search_id, results_path, min_p_value, n_masses, fitness FROM rated_members
