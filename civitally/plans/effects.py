"""Effect analysis: drivers of turnaround changes and spillover from demolitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.periods import quarter_label, quarter_start
from civitally.functions.text import tidy_address
from civitally.operators.joins import lookup_join, union_all
from civitally.operators.proximity import (
    explode_neighbour_cells,
    has_valid_coordinates,
    grid_cell,
)
from civitally.plans import selections
from civitally.plans.addresses import demolition_case_match
from civitally.plans.measures import APPROVAL_LABELS, TURNAROUND
from civitally.rules import Rules
from civitally.sources.records import Records, Source
from civitally.sources.scratch import materialize

_ZONES = ("near_before", "near_after", "ring_before", "ring_after")
# Grid cell size as (width in ring radii, length in periods). Larger cells replicate each site less
# but produce more candidate pairs to filter, which is cheap when address is also a join key.
_MAP_GRID = (2, 1)
_HOME_GRID = (8, 8)


def turnaround_change_drivers(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Decompose the quarterly change in both turnaround measures into mix and speed effects.

    Inspections are segmented by council district and approvals by permit type. A segment's
    ``mix_effect`` is its change in share times its mean days averaged over both quarters, and its
    ``speed_effect`` is its change in mean days times its average share. A quarter's effects sum to
    the change in the unrounded measure. Quarters are omitted if the previous quarter has no rows.
    """
    records = Records(spark, source)
    inspected_cases = selections.with_district(
        selections.get_inspected_cases(records, rules), records
    )
    approved_permits = selections.get_staff_approved_permits(records, rules)
    permit_weight = "1" if rules.count_once else "issue_events"
    measure_inputs = {
        TURNAROUND.index: inspected_cases.selectExpr(
            "inspected_at", "council_district", "age_in_days", "1"
        ),
        APPROVAL_LABELS["index"]: approved_permits.selectExpr(
            "issued_at", "permit_type", "days_to_approve", permit_weight
        ),
    }
    segments = materialize(
        union_all(
            df.toDF("at", "segment", "days", "count").withColumn("index", F.lit(index))
            for index, df in measure_inputs.items()
        )
        .groupBy("index", quarter_start("at").alias("quarter"), "segment")
        .agg(
            F.expr("sum(count) AS items"),
            F.expr("sum(days * count) / sum(count) AS mean"),
        )
    )
    totals = segments.groupBy("index", "quarter").agg(F.sum("items").alias("all_items"))
    next_quarter = F.add_months("quarter", 3)
    previous_totals = totals.select("index", next_quarter, "all_items")
    paired_totals = totals.join(
        previous_totals.toDF("index", "quarter", "all_before"), ["index", "quarter"]
    )
    previous_segments = segments.withColumn("quarter", next_quarter).withColumnsRenamed(
        {"items": "items_before", "mean": "mean_before"}
    )
    metric_cols = ("items", "mean", "items_before", "mean_before")
    paired_segments = (
        union_all([segments, previous_segments])
        .groupBy("index", "quarter", "segment")
        .agg(*(F.max(name).alias(name) for name in metric_cols))
    )
    shares = lookup_join(paired_segments, paired_totals, ["index", "quarter"]).select(
        "index",
        quarter_label("quarter").alias("yearqtr"),
        "segment",
        F.expr("coalesce(items, 0) / all_items AS share"),
        F.expr("coalesce(items_before, 0) / all_before AS previous_share"),
        F.col("mean").alias("mean_days"),
        F.col("mean_before").alias("previous_mean_days"),
    )
    current_mean = F.coalesce("mean_days", "previous_mean_days")
    previous_mean = F.coalesce("previous_mean_days", "mean_days")
    return shares.withColumns(
        {
            "mix_effect": F.expr("share - previous_share")
            * (current_mean + previous_mean)
            / 2,
            "speed_effect": (current_mean - previous_mean)
            * F.expr("share + previous_share")
            / 2,
        }
    )


def demolition_spillover(
    spark: SparkSession,
    source: Source,
    rules: Rules = Rules(),
    near_feet: float = 250,
    ring_feet: float = 750,
    days: int = 365,
) -> DataFrame:
    """Compare before-and-after complaint counts near each demolition with those in an outer ring.

    Each site uses its matched case's coordinates, and complaints at its own address are excluded.
    ``expected_after`` is the near count expected if it had followed the ring's trend. ``is_ripe``
    is true when the follow-up period of ``days`` days is complete by the run date.
    """
    records = Records(spark, source)
    geocoded_cases = selections.get_enforcement_cases(records, rules).where(
        has_valid_coordinates()
    )
    demolitions = demolition_case_match(spark, records, rules)
    sites = materialize(
        demolitions.join(geocoded_cases.select("case_id", "x", "y"), "case_id")
    )
    complaints = geocoded_cases.where("filed_at IS NOT NULL").select(
        tidy_address("location").alias("address"),
        "x",
        "y",
        F.to_date("filed_at").alias("day"),
    )
    nearby_counts = _count_nearby_complaints(
        sites, complaints, [], _MAP_GRID, near_feet, ring_feet, days
    )
    same_address_counts = _count_nearby_complaints(
        sites, complaints, ["address"], _HOME_GRID, near_feet, ring_feet, days
    )
    site_keys = ["x", "y", "start_date"]
    site_counts = lookup_join(sites, nearby_counts, site_keys, "left").join(
        same_address_counts.withColumnRenamed("zones", "own"),
        [*site_keys, "address"],
        "left",
    )
    net_count_exprs = (
        f"coalesce(zones.{zone}, 0) - coalesce(own.{zone}, 0) AS {zone}"
        for zone in _ZONES
    )
    return site_counts.selectExpr(
        "address", "start_date", "case_id", *net_count_exprs
    ).withColumns(
        {
            "expected_after": F.expr(
                "try_divide(double(near_before) * ring_after, ring_before)"
            ),
            "is_ripe": F.date_add("start_date", days) <= rules.run_date,
        }
    )


def _count_nearby_complaints(
    sites: DataFrame,
    complaints: DataFrame,
    join_keys: Sequence[str],
    cell_size: tuple[int, int],
    near_feet: float,
    ring_feet: float,
    days: int,
) -> DataFrame:
    """Count complaints matching on ``join_keys`` by zone for each site location and start date.

    Both sides are reduced to one row per point and day, so the date range bounds the cost of a
    heavily skewed location. They are joined on the grid cells of ``cell_size`` in range of a site.
    """
    site_keys = [*join_keys, "x", "y", "start_date"]
    cell_width, bucket_periods = cell_size

    def time_bucket(date_col: str, period_offset: int = 0) -> Column:
        return F.expr(
            f"(floor(unix_date({date_col}) / {days}) + {period_offset}) DIV {bucket_periods}"
        )

    site_cells = (
        sites.select(*site_keys)
        .distinct()
        .withColumn("cell", explode_neighbour_cells(ring_feet, width=cell_width))
        .withColumn(
            "span",
            F.explode(
                F.sequence(time_bucket("start_date", -1), time_bucket("start_date", 1))
            ),
        )
    )
    daily_counts = (
        complaints.groupBy(*join_keys, "x", "y", "day")
        .count()
        .withColumns(
            {"cell": grid_cell(ring_feet, width=cell_width), "span": time_bucket("day")}
        )
        .withColumnsRenamed({"x": "spot_x", "y": "spot_y"})
    )
    distance_sq = F.expr("(x - spot_x) * (x - spot_x) + (y - spot_y) * (y - spot_y)")
    day_offset = F.datediff("day", "start_date")
    distance_bands = distance_sq <= near_feet**2, distance_sq > near_feet**2
    conditions = (
        in_band & in_period
        for in_band in distance_bands
        for in_period in (day_offset < 0, day_offset > 0)
    )
    zone_counts = (
        F.sum(F.when(condition, F.col("count"))).alias(zone)
        for zone, condition in zip(_ZONES, conditions)
    )
    # Two scalar columns are cheaper to shuffle and sort than an array column.
    cell_cols = {"column": F.col("cell")[0], "row": F.col("cell")[1]}
    # Use a sort-merge join: Spark estimates exploded data at its input size and might broadcast it.
    site_cells = site_cells.withColumns(cell_cols).hint("merge")
    candidate_pairs = lookup_join(
        daily_counts.withColumns(cell_cols),
        site_cells,
        [*join_keys, *cell_cols, "span"],
    )
    pairs_in_range = candidate_pairs.where(
        (distance_sq <= ring_feet**2) & (F.abs(day_offset) <= days)
    )
    return pairs_in_range.groupBy(*site_keys).agg(F.struct(*zone_counts).alias("zones"))
