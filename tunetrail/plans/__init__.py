"""Analytical transformations that take and return DataFrames without modifying any stored table.

Each analysis is available as a DataFrame transformation and as a query taking ``(spark, data_dir)`` that
reads its input tables from ``data_dir``.
"""
