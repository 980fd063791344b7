"""Spatial analysis of cases. Coordinates and distances are in feet.

Cases with identical coordinates are aggregated into one point, so locations with many cases do not
cause data skew.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.operators.graph import connected_components
from civitally.operators.joins import lookup_join, union_all
from civitally.operators.proximity import has_valid_coordinates, radius_join
from civitally.plans import selections
from civitally.rules import Rules
from civitally.sources.records import Records, Source
from civitally.sources.scratch import materialize

_POINT_COLUMNS = ["x", "y"]


def _aggregate_by_point(cases: DataFrame) -> DataFrame:
    """Return the case count (``cases``) and lowest case id (``lead_id``) for each point."""
    return cases.groupBy(*_POINT_COLUMNS).agg(
        F.count("*").alias("cases"), F.min("case_id").alias("lead_id")
    )


def hearing_hotspots(
    spark: SparkSession, source: Source, rules: Rules = Rules(), cell_feet: float = 500
) -> DataFrame:
    """Count hearings in each grid cell and in its surrounding 3x3 block.

    A cell is a hotspot if its block count is at least 1.5 times the mean of all blocks.
    """
    records = Records(spark, source)
    cells = (
        selections.get_hearing_events(records, rules)
        .groupBy("case_id")
        .count()
        .join(
            selections.get_hearing_cases(records, rules).where(has_valid_coordinates()),
            "case_id",
        )
        .groupBy(
            *(
                F.floor(F.col(axis) / cell_feet).alias(f"from_{axis}")
                for axis in _POINT_COLUMNS
            )
        )
        .agg(F.sum("count").alias("hearings"), F.count("*").alias("cases"))
    )
    blocks = materialize(
        cells.selectExpr("*", "explode(array(-1, 0, 1)) AS across")
        .selectExpr("*", "explode(array(-1, 0, 1)) AS up")
        .selectExpr(
            "*", "try_add(from_x, across) AS cell_x", "try_add(from_y, up) AS cell_y"
        )
        .groupBy("cell_x", "cell_y")
        .agg(
            F.expr("sum(hearings) FILTER (WHERE across = 0 AND up = 0) AS hearings"),
            F.expr("sum(cases) FILTER (WHERE across = 0 AND up = 0) AS cases"),
            F.sum("hearings").alias("block_hearings"),
        )
        .where("cases IS NOT NULL")
    )
    # Use integer arithmetic so rounding cannot exclude a block at exactly 1.5 times the mean.
    threshold = blocks.selectExpr(
        "(3 * sum(block_hearings) - 1) DIV (2 * count(*))"
    ).scalar()
    return blocks.withColumn("is_hotspot", F.col("block_hearings") > threshold)


def nearby_open_cases(
    spark: SparkSession, source: Source, rules: Rules = Rules(), radius: float = 250
) -> DataFrame:
    """For each open case, count the other open cases within ``radius`` and find the nearest."""
    cases = selections.get_open_geocoded_cases(Records(spark, source), rules).select(
        "case_id", *_POINT_COLUMNS
    )
    points = materialize(_aggregate_by_point(cases))
    query_points = points.select(*_POINT_COLUMNS)
    matches = radius_join(
        query_points, points, radius, summaries={"cases": F.sum}, nearest="lead_id"
    )
    other_point = F.expr(
        "if(squared_distance > 0, struct(squared_distance, lead_id), NULL)"
    )
    neighbour_stats = matches.groupBy(*_POINT_COLUMNS).agg(
        F.expr("sum(cases) - 1 AS neighbours"), F.min(other_point).alias("next")
    )
    # Co-located cases use the lowest id at their point as nearest; that case uses the second lowest.
    case_points = lookup_join(cases, points, _POINT_COLUMNS)
    non_lead_cases = case_points.where("case_id != lead_id")
    second_ids = non_lead_cases.groupBy(*_POINT_COLUMNS).agg(
        F.min("case_id").alias("second_id")
    )
    return lookup_join(
        case_points,
        neighbour_stats.join(second_ids, _POINT_COLUMNS, "left"),
        _POINT_COLUMNS,
    ).selectExpr(
        "case_id",
        "neighbours",
        "coalesce(nullif(lead_id, case_id), second_id, next.lead_id) AS nearest_case_id",
        "if(cases > 1, 0, sqrt(next.squared_distance)) AS nearest_feet",
    )


def fill_missing_districts(
    spark: SparkSession, source: Source, rules: Rules = Rules(), radius: float = 500
) -> DataFrame:
    """Impute each missing council district from the nearest case within ``radius`` that has one."""
    records = Records(spark, source)
    cases = selections.with_district(
        selections.filter_not_deleted(records.cases), records
    )
    cases_missing_district = cases.where("council_district IS NULL").select(
        "case_id", *_POINT_COLUMNS
    )
    donor = F.when(
        F.isnotnull("council_district"), F.struct("case_id", "council_district")
    )
    points = materialize(
        cases.where(has_valid_coordinates())
        .groupBy(*_POINT_COLUMNS)
        .agg(
            F.expr("bool_or(council_district IS NULL) AS is_lacking"),
            F.min(donor).alias("donor"),
        )
    )
    donors = points.where("donor IS NOT NULL").select(*_POINT_COLUMNS, "donor")
    nearest_donors = (
        radius_join(
            points.where("is_lacking").select(*_POINT_COLUMNS),
            donors,
            radius,
            nearest="donor",
        )
        .groupBy(*_POINT_COLUMNS)
        .agg(F.min(F.struct("squared_distance", "donor")).alias("closest"))
    )
    return lookup_join(
        cases_missing_district, nearest_donors, _POINT_COLUMNS, "left"
    ).selectExpr(
        "case_id",
        "closest.donor.case_id AS donor_case_id",
        "closest.donor.council_district",
        "sqrt(closest.squared_distance) AS feet",
    )


def _label_clusters(core_points: DataFrame, radius: float) -> DataFrame:
    """Connect core points within ``radius`` and label each component by its lowest ``lead_id``."""
    # Points in a tile are all within the radius of each other, so one graph node per tile suffices.
    tile_size = 2.0 ** math.floor(math.log2(0.7 * radius))
    core_points = core_points.withColumn(
        "tile", F.array(*(F.rint(F.col(axis) / tile_size) for axis in _POINT_COLUMNS))
    )
    tiles = core_points.groupBy("tile").agg(F.min("lead_id").alias("node"))
    nodes = materialize(
        lookup_join(core_points, tiles, "tile").select(*_POINT_COLUMNS, "node")
    )
    target_nodes = nodes.withColumnRenamed("node", "other")
    edges = radius_join(nodes, target_nodes, radius, summaries={"other": F.min}).select(
        "node", "other"
    )
    members = materialize(
        lookup_join(nodes, connected_components(edges), "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
    )
    cluster_ids = members.groupBy("component").agg(F.min("node").alias("cluster_id"))
    return lookup_join(members, cluster_ids, "component").select(
        *_POINT_COLUMNS, "cluster_id"
    )


def blight_clusters(
    spark: SparkSession,
    source: Source,
    rules: Rules = Rules(),
    radius: float = 200,
    core_cases: int = 6,
) -> DataFrame:
    """Cluster open cases with DBSCAN to identify dense areas for enforcement sweeps.

    A ``core`` case has at least ``core_cases`` cases within ``radius``, including itself. An
    ``edge`` case (border point) is within ``radius`` of a core case and takes the lowest cluster id
    among those in range. All other cases are ``alone`` (noise).
    """
    cases = selections.get_open_geocoded_cases(Records(spark, source), rules).select(
        "case_id", *_POINT_COLUMNS
    )
    points = materialize(_aggregate_by_point(cases))
    classified_points = materialize(
        radius_join(
            points.drop("cases"),
            points.drop("lead_id"),
            radius,
            summaries={"cases": F.sum},
        )
        .groupBy(*_POINT_COLUMNS, "lead_id")
        .agg((F.sum("cases") >= core_cases).alias("is_core"))
    )
    core_points = _label_clusters(classified_points.where("is_core"), radius)
    non_core_points = classified_points.where("NOT is_core").select(*_POINT_COLUMNS)
    border_points = (
        radius_join(
            non_core_points, core_points, radius, summaries={"cluster_id": F.min}
        )
        .groupBy(*_POINT_COLUMNS)
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    roles = union_all(
        [
            core_points.withColumn("role", F.lit("core")),
            border_points.withColumn("role", F.lit("edge")),
        ]
    )
    return lookup_join(cases, roles, _POINT_COLUMNS, "left").selectExpr(
        "case_id", "coalesce(role, 'alone') AS role", "cluster_id"
    )
