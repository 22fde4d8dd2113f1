"""End-to-end jobs over a data folder of Parquet tables.

Every job function takes ``(spark, data_dir, **parameters)``, reads the tables
it needs from ``data_dir`` and returns a DataFrame (jobs that write files or
models also return what they wrote, read back). Modules with a ``main``
function are ``spark-submit`` entry points. Constants ending in ``_SQL`` state
the same result in DuckDB SQL over views named after the tables; the test
suite compares both.
"""
