"""End-to-end jobs: each takes a SparkSession and an export folder and returns a DataFrame."""
