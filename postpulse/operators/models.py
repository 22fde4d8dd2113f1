"""Sentiment classifiers on text features, built on Spark ML.

* one-vs-rest linear SVMs (the default classifier): one ``LinearSVC`` per
  class seen in training (hinge loss, L2 0.1, at most 10 iterations, tolerance
  0.1, intercept, standardised features); the class with the largest margin wins,
  the lowest class on an exact tie;
* multinomial logistic regression (at most 20 iterations, L2 0.3, no L1);
* multinomial naive Bayes with smoothing 2.

Labels are indexed over the classes present in the training rows before a fit
and mapped back afterwards by a final ``SQLTransformer`` stage, so a class
missing from training gets no model and predictions are always original
labels. A trained classifier is one ``PipelineModel`` (text features followed
by the classifier), saved and loaded as a unit. Fits read their training rows
many times, so callers pass cached inputs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes, OneVsRest
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SVM_PARAMS = {"maxIter": 10, "regParam": 0.1, "tol": 0.1, "fitIntercept": True, "standardization": True}
LOGISTIC_PARAMS = {"maxIter": 20, "regParam": 0.3, "elasticNetParam": 0.0, "family": "multinomial", "fitIntercept": True}
NAIVE_BAYES_PARAMS = {"smoothing": 2.0, "modelType": "multinomial"}
MODELS = ("svm_one_vs_rest", "logistic_regression", "naive_bayes")

LABEL_INDEX = "label_idx"
PREDICTION_INDEX = "prediction_idx"


def seen_classes(train: DataFrame, label_col: str = "label") -> list[int]:
    """Distinct labels of the training rows (a handful of values)."""
    return sorted(int(r[0]) for r in train.select(label_col).distinct().collect() if r[0] is not None)


def _class_array(classes: list[int]) -> str:
    return "array(" + ", ".join(str(int(c)) for c in classes) + ")"


def index_labels(df: DataFrame, classes: list[int], label_col: str = "label") -> DataFrame:
    """Adds label_idx, the position of the label among ``classes``."""
    pos = F.array_position(F.array(*[F.lit(int(c)) for c in classes]), F.col(label_col)) - 1
    return df.withColumn(LABEL_INDEX, pos.cast("double"))


def label_back(classes: list[int]) -> SQLTransformer:
    """Stage turning prediction_idx back into the original label."""
    return SQLTransformer(
        statement=(
            f"SELECT *, CAST(element_at({_class_array(classes)}, CAST({PREDICTION_INDEX} AS INT) + 1) "
            "AS DOUBLE) AS prediction FROM __THIS__"
        )
    )


def _estimator(model: str, **changed):
    common = {"featuresCol": "features", "labelCol": LABEL_INDEX, "predictionCol": PREDICTION_INDEX}
    if model == "svm_one_vs_rest":
        return OneVsRest(classifier=LinearSVC(**SVM_PARAMS | changed), parallelism=4, **common)
    if model == "logistic_regression":
        return LogisticRegression(**LOGISTIC_PARAMS | changed, **common)
    if model == "naive_bayes":
        return NaiveBayes(**NAIVE_BAYES_PARAMS | changed, **common)
    raise ValueError(f"unknown model {model!r}; expected one of {MODELS}")


@dataclass
class Classifier:
    """A fitted text classifier: feature stages, then the model, then the
    label mapping, as one PipelineModel."""

    pipeline: PipelineModel
    classes: list[int]

    def transform(self, docs: DataFrame) -> DataFrame:
        return self.pipeline.transform(docs)

    def save(self, path: str) -> None:
        """The pipeline under ``path``/pipeline, the classes as a small table beside it.
        A model that is there already is not replaced."""
        from pyspark.sql import SparkSession

        self.pipeline.write().save(f"{path}/pipeline")
        rows = SparkSession.getActiveSession().createDataFrame([(int(c),) for c in self.classes], "class INT")
        rows.coalesce(1).write.mode("errorifexists").parquet(f"{path}/classes")

    @staticmethod
    def load(path: str) -> "Classifier":
        from pyspark.sql import SparkSession

        classes = SparkSession.getActiveSession().read.parquet(f"{path}/classes").orderBy("class").collect()
        return Classifier(PipelineModel.load(f"{path}/pipeline"), [r[0] for r in classes])

    @property
    def model(self):
        return self.pipeline.stages[-2]


def fit_classifier(
    train_features: DataFrame,
    features: PipelineModel,
    model: str = "svm_one_vs_rest",
    classes: list[int] | None = None,
    **changed,
) -> Classifier:
    """Fit ``model`` on rows that already carry ``features`` and ``label``;
    ``changed`` settings replace the model's own (such as ``maxIter=10`` for the
    quicker logistic regression, or ``regParam``)."""
    classes = classes or seen_classes(train_features)
    # A table that has the index already is passed on as it is, so that its cache is used.
    indexed = train_features if LABEL_INDEX in train_features.columns else index_labels(train_features, classes)
    fitted = _estimator(model, **changed).fit(indexed)
    return Classifier(PipelineModel(stages=[*features.stages, fitted, label_back(classes)]), classes)


def ovr_summary(clf: Classifier, train: DataFrame, label_col: str = "label") -> DataFrame:
    """One row per class of a one-vs-rest SVM: class, n_positive, n_train,
    intercept, n_nonzero. Counts come from one aggregation over train rows."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    params = [
        (int(c), float(m.intercept), int(sum(1 for v in m.coefficients.toArray() if v != 0.0)))
        for c, m in zip(clf.classes, clf.model.models)
    ]
    fitted = spark.createDataFrame(params, "class INT, intercept DOUBLE, n_nonzero BIGINT")
    counts = train.groupBy(F.col(label_col).cast("int").alias("class")).agg(F.count(F.lit(1)).alias("n_positive"))
    # Every training row has a class, so the class counts sum to n_train; the
    # window runs over one row per class.
    counts = counts.withColumn("n_train", F.sum("n_positive").over(Window.partitionBy()))
    return fitted.join(counts, "class", "inner").select("class", "n_positive", "n_train", "intercept", "n_nonzero")


def max_probability(col: str = "probability") -> F.Column:
    return F.array_max(vector_to_array(F.col(col)))


def fit_binary_svm(train_features: DataFrame, positive: int = 3, label_col: str = "label"):
    """One linear SVM separating class ``positive`` from the rest."""
    target = (F.col(label_col) == positive).cast("double")
    return LinearSVC(featuresCol="features", labelCol="target", **SVM_PARAMS).fit(
        train_features.withColumn("target", target)
    )


def svm_margin(col: str = "rawPrediction") -> F.Column:
    """The signed margin of a binary LinearSVC prediction."""
    return vector_to_array(F.col(col))[1]
