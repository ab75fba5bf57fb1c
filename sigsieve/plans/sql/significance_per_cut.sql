SELECT * FROM cut_significances
