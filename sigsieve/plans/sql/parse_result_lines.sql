SELECT * FROM result_values
