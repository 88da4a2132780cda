"""Incremental jobs: streaming review cleaning, running statistics, scoring and merges."""
