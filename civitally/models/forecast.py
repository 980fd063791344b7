"""Forecast each district's inspection volume a year ahead to support staffing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.periods import date_sequence, start_of_day, month_start
from civitally.models.training import holdout_start
from civitally.operators.periods import fill_calendar
from civitally.plans import selections
from civitally.rules import Rules
from civitally.sources.records import Records, Source
from civitally.sources.scratch import materialize


def inspection_volume_forecast(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Forecast each district's monthly inspections in the last full year from earlier years.

    A linear trend over the district's history sets the level. Seasonality is estimated citywide,
    because a single district has too little monthly data.
    """
    records = Records(spark, source)
    holdout_year = holdout_start(rules).year
    start = date(rules.start_date.year, 1, 1)
    end = date(holdout_year + 1, 1, 1)
    inspections = selections.filter_completed(records.inspections).where(
        (F.col("inspected_at") >= start_of_day(start))
        & (F.col("inspected_at") < start_of_day(end))
    )
    counts = (
        inspections.groupBy("case_id", month_start("inspected_at").alias("month_start"))
        .count()
        .join(records.case_details.where("council_district IS NOT NULL"), "case_id")
        .groupBy("council_district", "month_start")
        .agg(F.sum("count").alias("actual"))
    )
    months = date_sequence(start, date(holdout_year, 12, 1), "1 month")
    monthly_counts = materialize(
        fill_calendar(counts, "council_district", "month_start", months)
    )
    monthly_counts = monthly_counts.withColumns(
        {
            "years_ahead": F.year("month_start") - holdout_year,
            "month": F.month("month_start"),
        }
    )

    history = monthly_counts.where("years_ahead < 0")
    levels = (
        history.groupBy("council_district")
        .agg(
            F.avg("actual").alias("mean"),
            F.regr_intercept("actual", "years_ahead").alias("trend"),
        )
        .where("mean > 0")
    )
    seasonality = history.groupBy("month").agg(F.avg("actual").alias("in_month"))
    overall_mean = history.agg(F.avg("actual")).scalar()
    seasonality = seasonality.withColumn(
        "season", F.try_divide("in_month", overall_mean)
    )
    return (
        monthly_counts.where("years_ahead = 0")
        .join(levels, "council_district")
        .join(seasonality, "month")
        .selectExpr(
            "council_district",
            "month_start",
            "actual",
            "greatest(coalesce(trend, mean), 0) * season AS forecast",
        )
    )
