"""skein: text, graph, clustering, classification, stream and report jobs as Spark DataFrame plans.

Operators are plain functions from DataFrames to DataFrames; they never create sessions, print or
collect unbounded data. Whole jobs that read a folder of Parquet tables live in ``skein.plans``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
