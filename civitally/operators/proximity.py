"""Exact radius searches on planar coordinates.

Sites are indexed on a grid whose cell size is the radius, and each probe (query point) is joined to
its 3x3 cell neighbourhood. Dense cells are never compared pairwise. A cell is aggregated as a whole
if its bounding box is inside the radius, pruned if it is outside, and otherwise split recursively
into sixteen subcells. A probe is therefore compared only with the few sites near its search
boundary or near its nearest neighbour.
"""

from collections.abc import Callable, Mapping
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitally.operators.joins import lookup_join, union_all
from civitally.sources.scratch import materialize

_PARTS_PER_SIDE = 4
# Clamp extreme coordinates to the last cell so that neighbouring cell indices do not overflow.
_MAX_CELL_INDEX = 2**62


def _squared_distance_sql(dx: str, dy: str) -> str:
    return f"({dx}) * ({dx}) + ({dy}) * ({dy})"


_SQ_DISTANCE_TO_SITE = _squared_distance_sql("x - _site_x", "y - _site_y")
_SQ_DISTANCE_TO_BOX = _squared_distance_sql(
    "greatest(_west - x, x - _east, 0)", "greatest(_south - y, y - _north, 0)"
)
_SQ_DISTANCE_TO_FAR_CORNER = _squared_distance_sql(
    "greatest(x - _west, _east - x)", "greatest(y - _south, _north - y)"
)
_SQ_BOX_DIAGONAL = _squared_distance_sql("_east - _west", "_north - _south")


def has_valid_coordinates() -> Column:
    """Check that ``x`` and ``y`` are both finite and positive."""
    return F.expr(
        "x > 0 AND y > 0 AND x < double('Infinity') AND y < double('Infinity')"
    )


def grid_cell(
    radius: float, x_offset: int = 0, y_offset: int = 0, *, width: int = 1
) -> Column:
    """Return the grid cell of ``x`` and ``y`` after offsetting. Offsets and ``width`` are in radii."""
    # Pad the cell size so that rounding cannot put points within the radius two cells apart.
    column, row = (
        f"least(floor({axis} / {radius * 1.001!r}D), {_MAX_CELL_INDEX})"
        for axis in "xy"
    )
    return F.expr(
        f"array(({column} + {x_offset}) DIV {width}, ({row} + {y_offset}) DIV {width})"
    )


def explode_neighbour_cells(radius: float, *, width: int = 1) -> Column:
    """Explode to one row per cell in range: nine cells, or at most four if ``width`` exceeds 1."""
    offsets = product((-1, 0, 1), repeat=2)
    cells = F.array(*(grid_cell(radius, *offset, width=width) for offset in offsets))
    return F.explode(cells if width == 1 else F.array_distinct(cells))


def radius_join(
    probes: DataFrame,
    sites: DataFrame,
    radius: float,
    *,
    summaries: Mapping[str, Callable[[str], Column]] | None = None,
    nearest: str | None = None,
    cell_points: int = 128,
) -> DataFrame:
    """Join each probe to the sites within ``radius``, returning partially aggregated rows.

    Both inputs have ``x`` and ``y``, and site coordinates must be unique. Each returned row has the
    probe's columns and describes one site or a group of sites all within ``radius`` of each other.

    ``summaries`` maps site columns to aggregates such as ``F.sum`` or ``F.min``. Applying the same
    aggregate to a probe's rows includes every site within the radius exactly once.

    ``nearest`` names a site column that is returned with ``squared_distance`` on single-site rows.
    These include any site at the probe's own location and the nearest sites at other locations.
    """
    summaries = dict(summaries or {})
    squared_radius = F.lit(radius * radius)
    probe_columns = probes.columns
    pending_columns = [*probe_columns, "_cell", "_summarized"]

    def join_individual_sites(pending: DataFrame, sites: DataFrame) -> DataFrame:
        pairs = _join_on_cell(pending, sites).withColumn(
            "squared_distance", F.expr(_SQ_DISTANCE_TO_SITE)
        )
        return pairs.where(F.col("squared_distance") <= squared_radius).select(
            *probe_columns,
            *(
                F.when(~F.col("_summarized"), F.col(name)).alias(name)
                for name in summaries
            ),
            *([nearest, "squared_distance"] if nearest else []),
        )

    pending = probes.withColumns(
        {"_cell": explode_neighbour_cells(radius), "_summarized": F.lit(not summaries)}
    )
    sites = sites.withColumn("_cell", grid_cell(radius))
    sites = sites.withColumnsRenamed({"x": "_site_x", "y": "_site_y"})

    is_dense = F.col("_points") > cell_points
    if _bounding_boxes(sites, {}).where(is_dense).isEmpty():
        return join_individual_sites(pending, sites)

    matches = []
    while True:
        boxes = materialize(_bounding_boxes(sites, summaries))
        classified = materialize(
            _classify_boxes(pending, boxes, squared_radius, bool(nearest))
        )
        matches.append(classified.where("_whole").select(*probe_columns, *summaries))
        to_refine = classified.where("_open").withColumn(
            "_summarized", F.expr("_summarized OR _whole")
        )
        matches.append(
            join_individual_sites(
                to_refine.where(~is_dense).select(*pending_columns), sites
            )
        )
        if boxes.where(is_dense).isEmpty():
            return union_all(matches)
        pending = _explode_subcells(to_refine.where(is_dense).select(*pending_columns))
        sites = materialize(
            _assign_subcells(sites, boxes.where(is_dense).drop(*summaries))
        )


def _join_on_cell(pending: DataFrame, cell_contents: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast.
    return lookup_join(pending.hint("merge"), cell_contents, "_cell")


def _bounding_boxes(
    sites: DataFrame, summaries: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    return sites.groupBy("_cell").agg(
        F.count("*").alias("_points"),
        F.min("_site_x").alias("_west"),
        F.max("_site_x").alias("_east"),
        F.min("_site_y").alias("_south"),
        F.max("_site_y").alias("_north"),
        *(aggregate(name).alias(name) for name, aggregate in summaries.items()),
    )


def _classify_boxes(
    pending: DataFrame, boxes: DataFrame, squared_radius: Column, find_nearest: bool
) -> DataFrame:
    """Flag each probe-box pair for aggregation (``_whole``), refinement (``_open``), or both."""
    candidates = _join_on_cell(pending, boxes).where(
        F.expr(_SQ_DISTANCE_TO_BOX) <= squared_radius
    )
    is_inside = (
        F.greatest(F.expr(_SQ_DISTANCE_TO_FAR_CORNER), F.expr(_SQ_BOX_DIAGONAL))
        <= squared_radius
    )
    needs_refinement = ~F.col("_summarized") & ~is_inside
    if find_nearest:
        # A nonzero distance to a box's far corner is an upper bound on the nearest-neighbour distance.
        min_far_corner = F.min(F.expr(f"nullif({_SQ_DISTANCE_TO_FAR_CORNER}, 0)"))
        upper_bound = F.coalesce(
            min_far_corner.over(Window.partitionBy("x", "y")), squared_radius
        )
        needs_refinement |= F.expr(_SQ_DISTANCE_TO_BOX) <= upper_bound
    classified = candidates.withColumns(
        {"_whole": ~F.col("_summarized") & is_inside, "_open": needs_refinement}
    )
    return classified.where("_whole OR _open")


def _explode_subcells(pending: DataFrame) -> DataFrame:
    subcells = pending.selectExpr(
        "*", f"explode(sequence(0L, {_PARTS_PER_SIDE**2 - 1})) AS _part"
    )
    return subcells.withColumn("_cell", F.expr("array_append(_cell, _part)")).drop(
        "_part"
    )


def _assign_subcells(sites: DataFrame, boxes: DataFrame) -> DataFrame:
    def bucket_index_sql(value: str, low: str, high: str) -> str:
        fraction = f"coalesce(try_divide({value} - {low}, {high} - {low}), 0)"
        return f"least(floor({fraction} * {_PARTS_PER_SIDE}), {_PARTS_PER_SIDE - 1})"

    x_index = bucket_index_sql("_site_x", "_west", "_east")
    y_index = bucket_index_sql("_site_y", "_south", "_north")
    subcell = F.expr(f"array_append(_cell, {x_index} * {_PARTS_PER_SIDE} + {y_index})")
    return (
        lookup_join(sites, boxes, "_cell")
        .withColumn("_cell", subcell)
        .select(*sites.columns)
    )
