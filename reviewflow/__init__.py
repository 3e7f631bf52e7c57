"""reviewflow: product-review analytics on Spark.

Reads reviews from landing files, message topics, catalog tables and a keyed
cell store; separates valid records from rejects; computes ratings reports in
batch and keeps them current as streams. Everything is expressed with
DataFrames, Spark SQL and Structured Streaming.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]
