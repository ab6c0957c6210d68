"""Logistic regression on numeric features, saved after fitting and loaded for scoring."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from clickweir.sources.scratch import checkpoint_eagerly


def fit_classifier(
    examples: DataFrame, features: Sequence[str], label: str, model_dir: str
) -> None:
    """Fit and save a model, given SQL expressions for the features and the boolean label.

    Two dummy examples with near-zero weight, one per class, keep the fit well defined when the
    training data is empty or has only one class.
    """
    training_examples = examples.select(
        _assemble_features(features),
        expr(f"double({label}) AS label"),
        expr("1D AS weight"),
    )
    dummy_examples = examples.sparkSession.range(0, 2, 1, 1).select(
        _assemble_features(["0"] * len(features)), expr("double(id)"), lit(1e-6)
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=0.01, maxIter=30, tol=1e-4
    )
    estimator.fit(checkpoint_eagerly(training_examples.union(dummy_examples))).save(
        f"{model_dir}/classifier"
    )


def with_probability(
    examples: DataFrame, features: Sequence[str], model_dir: str
) -> DataFrame:
    """Add the positive-class ``probability`` predicted by the saved model."""
    model = LogisticRegressionModel.load(f"{model_dir}/classifier")
    scored = model.transform(examples.select("*", _assemble_features(features)))
    return scored.select(
        *examples.columns, vector_to_array("probability")[1].alias("probability")
    )


def _assemble_features(features: Sequence[str]) -> Column:
    features_sql = ", ".join(f"double({feature})" for feature in features)
    return array_to_vector(expr(f"array({features_sql})")).alias("features")
