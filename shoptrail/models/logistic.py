"""Logistic regression shared by the binary classification models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.filesystem import FileSystem
from shoptrail.runtime import scratch_path

# Feature hashing keeps the model size fixed regardless of the cardinality of categorical features.
NUM_HASH_FEATURES = 2**13
MAX_ITERATIONS = 30


def fit_and_score(
    train_df: DataFrame,
    test_df: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    penalty: float = 2.0,
) -> DataFrame:
    """Fit on ``train_df`` and return ``test_df`` with ``score``, the probability that ``label_col`` is true.

    String features are treated as categorical, and numeric features should be roughly unit scale. ``penalty`` is
    the L2 regularization strength, divided by the training row count so that its effect shrinks as data grows.
    If the training data lacks either class, every row gets the smoothed base rate.
    """
    num_rows, num_positive = train_df.agg(F.count("*"), F.count_if(label_col)).first()
    if num_positive in (0, num_rows):
        return test_df.withColumn("score", F.lit((num_positive + 1) / (num_rows + 2)))

    hasher = FeatureHasher(
        inputCols=list(feature_cols),
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    lr = LogisticRegression(
        regParam=penalty / num_rows,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    model = lr.fit(
        hasher.transform(train_df).select(
            "features", F.col(label_col).cast("double").alias("label")
        )
    )
    # Save and reload the model to drop its SparkSession reference, which cannot be serialized to executors
    # once metrics have been observed.
    path = scratch_path(test_df.sparkSession, "model")
    model.write().session(test_df.sparkSession).save(path)
    FileSystem(test_df.sparkSession, path).remove_at_exit(path)
    model = LogisticRegressionModel.read().session(test_df.sparkSession).load(path)
    scored = model.transform(hasher.transform(test_df))
    return scored.select(
        *test_df.columns, vector_to_array("probability")[1].alias("score")
    )
