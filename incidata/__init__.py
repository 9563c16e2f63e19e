"""Incident analytics on Spark.

Cleans raw incident records (Parquet extract, JSON feed, CSV export lines),
models them as a star schema, answers regional / monthly / top-k reports,
forecasts monthly volumes and mines the records for patterns, clusters and
classifiers.  Every public function maps DataFrames to DataFrames so that
Catalyst plans the whole job; nothing reaches the Spark driver but model
parameters and single scalar values.
"""

__version__ = "0.1.0"
