"""Structured Streaming jobs that read from the landing zone.

Each job also has a ``(spark, data_dir)`` query that replays the tables in ``data_dir`` through the
stream, stopping and restarting it midway, and returns the stored result.
"""
