"""postpulse: Spark-native trend, sentiment and text-classification jobs over
collections of short social-media posts.

The package is organised by role:

* ``postpulse.functions`` - column expressions (ID parsing and dating, sentiment
  labels, reproducible key hashes, text cleaning, tokens, hashed term buckets).
* ``postpulse.sources`` - readers and writers for the sharded score, ID-list and
  post files, and for the Parquet tables that hold their lines.
* ``postpulse.operators`` - table-level operators that take and return
  DataFrames: trends, data quality, hydration, the training corpus, text
  features, models and metrics.
* ``postpulse.plans`` - end-to-end jobs that read tables from a data folder,
  plus ``spark-submit`` entry points.
* ``postpulse.streaming`` - Structured Streaming versions of the ingest and
  trend jobs.

Importing the package starts nothing; every function takes a SparkSession or
DataFrames from the caller.
"""

__version__ = "0.1.0"
