"""Jobs over a folder of stored tables: each takes (spark, base_dir) and returns a DataFrame."""
