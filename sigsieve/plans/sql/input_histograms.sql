SELECT * FROM input_bins
