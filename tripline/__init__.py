"""tripline: taxi-trip analytics on Apache Spark.

Decodes trip messages, enriches and validates trip rows, loads the serving
stores, computes the dashboard's charts and map layers in batch and as
streams, and trains a long-trip classifier.  Everything is expressed with
DataFrames, Spark SQL, Structured Streaming and MLlib so that Catalyst plans
the work and it scales out with the cluster.
"""

__version__ = "0.1.0"
