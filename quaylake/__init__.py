"""quaylake: a Spark-native daily retail load.

Files delivered to an inbox are checked, landed and archived; JSON and CSV feeds are
ingested incrementally with lineage; named quality rules warn, drop or fail; latest-value
(SCD type 1) and full-history (SCD type 2) dimensions are kept; nested orders are
flattened; customer and daily sales summaries are published.  Everything is expressed
with DataFrames, Spark SQL and Structured Streaming so it scales out with the cluster.
"""

__version__ = "0.1.0"
