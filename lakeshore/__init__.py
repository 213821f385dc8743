"""lakeshore: a Spark-native store-performance lakehouse.

Operators are functions from DataFrames to DataFrames.  They take earlier
state (mappings, the store dimension) and the run clock as arguments, and
leave reading and writing to thin calls on Spark's own readers and writers.
"""

__version__ = "0.1.0"
