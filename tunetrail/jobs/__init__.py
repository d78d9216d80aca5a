"""Batch jobs that modify the warehouse or write files.

Each job also has a dry-run query that takes ``(spark, data_dir)``. It runs the full job against a
scratch branch of the tables in ``data_dir`` and returns what the job wrote. ``data_dir`` itself is
never modified.
"""
