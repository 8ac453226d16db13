"""Whole jobs over a folder of Parquet tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

Jobs that must leave files behind (tables, CSV, JSON, text) write them below a fresh run folder
(see :mod:`skein.session`) and return the result read back from what they wrote.
"""
