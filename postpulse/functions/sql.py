"""SQL names for the row rules, for users who write Spark SQL.

:func:`register` creates session-scoped SQL functions whose bodies are plain
SQL expressions, so they run inside the JVM like the DataFrame versions:

* ``discretize_sentiment(s FLOAT) -> INT`` - the four-class label
* ``parse_post_id(t STRING) -> BIGINT`` - the ID rule
* ``post_day(id BIGINT) -> DATE`` - the UTC day of a numeric post ID
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from postpulse.functions.ids import ID_EPOCH_MS, ID_TIMESTAMP_SHIFT

# ID text without leading and trailing code points 0 to 32.
_TRIMMED = "regexp_replace(t, '^[\\\\x00-\\\\x20]+|[\\\\x00-\\\\x20]+$', '')"

FUNCTIONS = {
    "discretize_sentiment": (
        "s FLOAT",
        "INT",
        "CASE WHEN s IS NULL OR isnan(s) THEN NULL WHEN s < -0.5 THEN 0 WHEN s <= 0 THEN 1 "
        "WHEN s <= 0.5 THEN 2 ELSE 3 END",
    ),
    "parse_post_id": (
        "t STRING",
        "BIGINT",
        f"CASE WHEN {_TRIMMED} RLIKE '^[+-]?[0-9]+$' THEN try_cast({_TRIMMED} AS BIGINT) END",
    ),
    "post_day": (
        "id BIGINT",
        "DATE",
        f"CAST(timestampadd(MILLISECOND, shiftright(id, {ID_TIMESTAMP_SHIFT}) + {ID_EPOCH_MS}, "
        "TIMESTAMP_NTZ'1970-01-01 00:00:00') AS DATE)",
    ),
}


def register(spark: SparkSession) -> None:
    for name, (params, returns, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
