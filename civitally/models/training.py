"""Shared helpers for predictive jobs: time-based holdout split, feature hashing and training."""

from datetime import date

from pyspark.ml import Estimator
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.rules import Rules

_NUM_FEATURES = 1 << 17


def holdout_start(rules: Rules) -> date:
    """Return the first day of the holdout period, which must be excluded from training."""
    return date(rules.run_date.year - 1, 1, 1)


def encode_traits(**values: Column) -> Column:
    """Encode categorical features as an array of ``name=value`` strings. Null is its own category."""
    return F.array(
        *(F.concat_ws("=", F.lit(name), value) for name, value in values.items())
    )


def predict_held_out(
    examples: DataFrame, estimator: Estimator, prediction_expr: Column, untrained: float
) -> DataFrame:
    """Fit on the ``is_training`` examples and return the remaining ones with a ``prediction``.

    Any number of ``traits`` are hashed into the estimator's ``features``. Each is hashed twice, so
    that traits colliding in one bucket remain distinguishable. The prediction is ``prediction_expr``
    evaluated on the model's output, or ``untrained`` if the training set is empty.
    """
    terms = F.expr("concat(traits, transform(traits, trait -> concat(trait, '#')))")
    encoder = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    examples = encoder.transform(examples.withColumn("terms", terms))
    train_df = examples.where("is_training")
    holdout_df = examples.where("NOT is_training")
    if train_df.isEmpty():
        return holdout_df.withColumn("prediction", F.lit(untrained))
    return (
        estimator.fit(train_df)
        .transform(holdout_df)
        .withColumn("prediction", prediction_expr)
    )
