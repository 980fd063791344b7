"""Clustering of open cases into compact zones, one per inspection team."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.plans import selections
from civitally.rules import Rules
from civitally.sources.records import Records, Source
from civitally.sources.scratch import materialize

Centre = tuple[float, float]


def _nearest_centre(centres: list[Centre]) -> Column:
    candidates_sql = ", ".join(
        f"struct((x - {x!r}D) * (x - {x!r}D) + (y - {y!r}D) * (y - {y!r}D) AS squared_feet, "
        f"{zone} AS zone, {x!r}D AS centre_x, {y!r}D AS centre_y)"
        for zone, (x, y) in enumerate(centres, start=1)
    )
    return F.expr(f"array_min(array({candidates_sql}))")


def _reseed_empty_zones(
    points: DataFrame, centres: list[Centre], zones: int
) -> list[Centre]:
    """Reseed each missing or unused centre in turn at the point farthest from its nearest centre."""
    while True:
        centres = sorted(centres)
        nonempty_zones = (
            points.withColumn("closest", _nearest_centre(centres))
            .groupBy("closest.zone")
            .agg(F.max(F.struct("closest.squared_feet", "x", "y")).alias("furthest"))
            .take(zones)
        )
        farthest_point = max(row.furthest for row in nonempty_zones)
        centres = [centres[row.zone - 1] for row in nonempty_zones]
        if len(centres) == zones or farthest_point.squared_feet == 0:
            return sorted(centres)
        centres.append((farthest_point.x, farthest_point.y))


def inspection_zones(
    spark: SparkSession, source: Source, rules: Rules = Rules(), zones: int = 12
) -> DataFrame:
    """Assign each open case to the zone with the nearest centre. Zones are numbered west to east.

    The centres come from k-means over the distinct case locations, weighted by case count.
    """
    cases = selections.get_open_geocoded_cases(Records(spark, source), rules).select(
        "case_id", "x", "y"
    )
    points = materialize(cases.groupBy("x", "y").count())
    # If there are no more points than zones, use each point as a centre.
    centres = sorted((row.x, row.y) for row in points.take(zones + 1)) or [(0.0, 0.0)]
    if len(centres) > zones:
        vectors = points.withColumn("features", array_to_vector(F.array("x", "y")))
        model = KMeans(k=zones, weightCol="count", maxIter=25, tol=1.0, seed=0).fit(
            vectors
        )
        fitted_centres = [(float(x), float(y)) for x, y in model.clusterCenters()]
        centres = _reseed_empty_zones(points, fitted_centres, zones)
    return cases.withColumn("closest", _nearest_centre(centres)).select(
        "case_id", "x", "y", "closest.zone", "closest.centre_x", "closest.centre_y"
    )
