SELECT model_name, file_id, tree_name, prefix, n_entries, status FROM tree_states
