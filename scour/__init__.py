"""Clean, profile and analyse tabular data on Spark.

Every operator takes a DataFrame and returns a DataFrame; the heavy work runs
as built-in Spark SQL expressions and aggregates so Catalyst can prune columns,
push filters into the scan and plan partial aggregation.
"""

__version__ = "0.1.0"
