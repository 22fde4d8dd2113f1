"""Classification metrics from one confusion table.

The (label, prediction) counts are one small aggregation over the predictions
(at most K x K rows); every metric is derived from that table, so the
predictions are read once however many metrics are reported. For class c,
w_c is its share of true labels, P_c = correct / predicted, R_c = correct /
true (0 on a zero denominator), F1_c = 2 P_c R_c / (P_c + R_c) (0 when both
are 0). Weighted metrics are sums of w_c times the per-class value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def confusion(
    predictions: DataFrame, label_col: str = "label", prediction_col: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """label, prediction, n_rows for every pair that occurs; with ``by``, within each
    group of these columns, here and in the functions below."""
    return (
        predictions.select(
            *by, F.col(label_col).cast("int").alias("label"), F.col(prediction_col).cast("int").alias("prediction")
        )
        .groupBy(*by, "label", "prediction")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def per_class(confusion_table: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """class, n_true, n_predicted, n_correct, precision, recall, f1 for each
    class occurring as a label or a prediction."""
    c = confusion_table
    as_true = c.select(
        *by,
        F.col("label").alias("class"),
        F.col("n_rows").alias("t"),
        F.lit(0).cast("long").alias("p"),
        F.when(F.col("label") == F.col("prediction"), F.col("n_rows")).otherwise(0).alias("k"),
    )
    as_pred = c.select(
        *by, F.col("prediction").alias("class"), F.lit(0).cast("long").alias("t"), F.col("n_rows").alias("p"), F.lit(0).cast("long").alias("k")
    )
    sums = as_true.unionByName(as_pred).groupBy(*by, "class").agg(
        F.sum("t").alias("n_true"), F.sum("p").alias("n_predicted"), F.sum("k").alias("n_correct")
    )
    precision = _ratio(F.col("n_correct"), F.col("n_predicted"))
    recall = _ratio(F.col("n_correct"), F.col("n_true"))
    out = sums.select(*by, "class", "n_true", "n_predicted", "n_correct", precision.alias("precision"), recall.alias("recall"))
    f1 = F.when(
        F.col("precision") + F.col("recall") > 0,
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
    ).otherwise(F.lit(0.0))
    return out.withColumn("f1", f1)


def summary(per_class_table: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row (for each group): n, accuracy, weighted_precision, weighted_recall, weighted_f1."""
    n = F.sum("n_true")
    return per_class_table.groupBy(*by).agg(
        n.alias("n"),
        (F.sum("n_correct") / n).alias("accuracy"),
        (F.sum(F.col("n_true") * F.col("precision")) / n).alias("weighted_precision"),
        (F.sum(F.col("n_true") * F.col("recall")) / n).alias("weighted_recall"),
        (F.sum(F.col("n_true") * F.col("f1")) / n).alias("weighted_f1"),
    )


def classification_metrics(
    predictions: DataFrame, label_col: str = "label", prediction_col: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    return summary(per_class(confusion(predictions, label_col, prediction_col, by), by), by)
