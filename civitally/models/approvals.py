"""Predict staff approval times so applicants can be given an estimate when they file."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.periods import start_of_day
from civitally.functions.text import normalize_text
from civitally.models.training import holdout_start, predict_held_out, encode_traits
from civitally.plans import selections
from civitally.rules import Rules
from civitally.sources.records import Records, Source
from civitally.sources.scratch import materialize


def permit_days_estimate(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Predict days to issuance for recent staff-approved permits from features known at filing.

    The target is log-transformed, so features have a multiplicative effect and a few very slow
    permits do not inflate all estimates.
    """
    features = encode_traits(
        work=normalize_text("permit_type"),
        code=normalize_text("code"),
        submitted=normalize_text("submittal_type"),
        weekday=F.weekday("filed_at"),
    )
    examples = selections.get_staff_approved_permits(
        Records(spark, source), rules
    ).select(
        "permit_id",
        F.col("days_to_approve").alias("actual_days"),
        F.log1p("days_to_approve").alias("label"),
        features.alias("traits"),
        (F.col("issued_at") < start_of_day(holdout_start(rules))).alias("is_training"),
    )
    estimator = LinearRegression(solver="l-bfgs", regParam=0.02)
    predicted_days = F.expr("greatest(expm1(prediction), 0)")
    predictions = predict_held_out(
        materialize(examples), estimator, predicted_days, untrained=0.0
    )
    return predictions.selectExpr(
        "permit_id", "actual_days", "prediction AS predicted_days"
    )
