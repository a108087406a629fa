"""End-to-end jobs: each function takes (spark, dataset folder) and returns a DataFrame."""
