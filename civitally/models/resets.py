"""Predict which initial hearings are likely to be reset, so staff can act in advance."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.periods import days_between, start_of_day
from civitally.functions.text import normalize_text
from civitally.models.training import holdout_start, predict_held_out, encode_traits
from civitally.operators.joins import lookup_join, union_all
from civitally.plans import selections
from civitally.rules import Rules
from civitally.sources.records import Records, Source
from civitally.sources.scratch import materialize


def _age_band(start_column: str, days_per_band: int, max_band: int) -> Column:
    band = F.floor(days_between(start_column, "event_at") / days_per_band)
    return F.when(band > max_band, max_band).otherwise(band)


def _last_notice_and_visit(
    hearing_times: DataFrame, records: Records, rules: Rules
) -> DataFrame:
    """Return each case's latest ``notice`` and inspection strictly before its initial hearing."""
    notices = selections.get_completed_events_by_category(
        records, rules.notice_category
    ).selectExpr(
        "case_id", "event_at AS at", "struct(event_at, event_id, status) AS notice"
    )
    inspections = selections.get_dated_inspections(records).selectExpr(
        "case_id", "inspected_at AS at", "inspected_at"
    )
    return (
        lookup_join(union_all([notices, inspections]), hearing_times, "case_id")
        .where("at < event_at")
        .groupBy("case_id")
        .agg(
            F.max("notice").alias("notice"), F.max("inspected_at").alias("inspected_at")
        )
    )


def hearing_reset_risk(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Predict reset probability for recent initial hearings by logistic regression on older ones.

    Hearings are reset for inadequate notice or a stale inspection, so the features cover how and
    when the latest notice was served and when the latest inspection took place. Data from the
    hearing onwards is excluded to prevent leakage.
    """
    records = Records(spark, source)
    initial_hearings = materialize(
        selections.get_hearings_with_initial_flag(records, rules)
        .where("is_initial AND event_at IS NOT NULL AND status IS NOT NULL")
        .withColumn("was_reset", selections.is_reset())
        .select("case_id", "event_id", "event_at", "event_type_id", "was_reset")
    )
    hearing_times = initial_hearings.select("case_id", "event_at").distinct()
    features = encode_traits(
        hearing_type=F.col("event_type_id"),
        notice_served=normalize_text("notice.status"),
        weeks_of_notice=_age_band("notice.event_at", 7, 8),
        fortnights_since_visit=_age_band("inspected_at", 14, 7),
    )
    examples = lookup_join(
        initial_hearings,
        _last_notice_and_visit(hearing_times, records, rules),
        "case_id",
        "left",
    )
    examples = examples.select(
        "event_id",
        "was_reset",
        F.col("was_reset").cast("double").alias("label"),
        features.alias("traits"),
        (F.col("event_at") < start_of_day(holdout_start(rules))).alias("is_training"),
    )
    estimator = LogisticRegression(family="binomial", regParam=0.02)
    reset_probability = vector_to_array(F.col("probability"))[1]
    predictions = predict_held_out(
        materialize(examples), estimator, reset_probability, untrained=0.5
    )
    return predictions.selectExpr("event_id", "was_reset", "prediction AS risk")
