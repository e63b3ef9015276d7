"""tillroll: retail order analytics on Apache Spark.

Every report is a function from DataFrames to a lazy DataFrame built from
Spark's own column expressions, so Catalyst prunes columns, pushes filters
into the Parquet scan and plans joins and aggregations for the cluster.
"""

__version__ = "0.1.0"
