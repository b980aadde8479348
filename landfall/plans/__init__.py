"""End-to-end jobs. Each takes DataFrames (and, where it stores results, a folder) and returns a DataFrame."""
