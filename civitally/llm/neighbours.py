"""Approximate nearest neighbour search using a forest of random-projection trees.

A shared top-level tree (the trunk) partitions the space into cells that fit in one task, and each
cell has its own forest. A query traverses a cell's trees with a single priority queue, and points
in the visited leaves are ranked by exact distance. Each query searches its primary cell first,
then only the cells that are likely to contain a closer neighbour.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice, takewhile

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.llm.blocks import (
    broadcast_join_if_small,
    assign_block,
    replicate_to_tiles,
)
from civitally.llm.projection_trees import Forest
from civitally.llm.tasks import Rows, map_groups, map_rows
from civitally.llm.vectors import is_valid_vector, infer_vector_dtype, sample_by_length
from civitally.operators.ranks import top_n_per_key
from civitally.sources.scratch import materialize

_TRUNK_CELL = -1
_SAMPLES_PER_CELL = 256


@dataclass(frozen=True)
class SearchParams:
    """Parameters that trade search cost against recall.

    In each cell, a query visits leaves until their sizes total ``search_points``. ``reach`` scales
    how far it searches beyond its primary cell. Each task processes about ``block_rows`` queries
    against one cell.
    """

    search_points: int = 8_192
    reach: float = 1.0
    block_rows: int = 16_384


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    *,
    trees: int = 64,
    leaf_size: int = 16,
    cell_rows: int = 16_384,
    max_sampled: int = 131_072,
    seed: int = 0,
) -> DataFrame:
    """Build a vector index with a row per cell shard, which can be saved like any other table.

    The trunk is fitted to a sample of at most ``max_sampled`` vectors. A cell that exceeds
    ``cell_rows``, for example due to many duplicates, is split into shards that are all searched.

    Rows with a null id are dropped, as are vectors that are null, empty or zero or that contain a
    null or non-finite component. Duplicate rows are indexed once.
    """
    rows = _select_valid_vectors(vectors, id_column, vector_column)
    precision = infer_vector_dtype(rows)
    trunks = _fit_trunks(rows, cell_rows, max_sampled, seed)

    def build_forest(shard_key: tuple, members: Rows) -> Rows:
        ids, points = zip(*(member for member, _ in groupby(members)))
        matrix = np.frombuffer(b"".join(points), precision).reshape(len(ids), -1)
        forest = Forest.grow(
            np.array(ids), matrix, trees, leaf_size, [seed, *shard_key]
        )
        yield *shard_key, forest.to_bytes()

    cell_keys = ["dimensions", "cell"]
    assigned = materialize(_assign_primary_cells(rows, trunks, precision))
    shard_counts = assigned.groupBy(*cell_keys).agg(
        F.ceil(F.count("*") / cell_rows).alias("shards")
    )
    sharded = (
        broadcast_join_if_small(assigned, shard_counts, cell_keys)
        .withColumn("shard", assign_block("shards"))
        .drop("shards")
    )
    schema = "dimensions int, cell long, shard long, forest binary"
    forests = map_groups(
        sharded, [*cell_keys, "shard"], build_forest, schema, order=["id", "vector"]
    )
    trunk_rows = [
        (dimensions, _TRUNK_CELL, 0, trunk.to_bytes())
        for dimensions, trunk in trunks.items()
    ]
    return materialize(
        forests.union(vectors.sparkSession.createDataFrame(trunk_rows, schema))
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    *,
    count: int = 10,
    effort: SearchParams = SearchParams(),
) -> DataFrame:
    """Return up to ``count`` approximate nearest neighbours per query, excluding its own id.

    Returns ``query_id``, a 1-based ``rank``, ``neighbour_id`` and the Euclidean ``distance``; ties
    go to the lower id. Queries are validated like indexed rows and only match vectors of the same
    dimension. A query with no candidates returns no rows. If an id has several vectors, the minimum
    distance is used. An empty index or query set returns no rows, and other columns are ignored.
    """
    trunk_rows = index.where(F.col("cell") == _TRUNK_CELL).collect()
    trunks = {row.dimensions: Forest.from_bytes(row.forest) for row in trunk_rows}
    queries = materialize(
        _select_valid_vectors(queries, id_column, vector_column).distinct()
    )

    def select_nearest(candidates: DataFrame) -> DataFrame:
        pairs = candidates.groupBy("query_id", "neighbour_id").agg(
            F.min("distance").alias("distance")
        )
        return top_n_per_key(
            pairs, "query_id", ["distance", "neighbour_id"], count, "rank"
        )

    primary_probes = _assign_primary_cells(queries, trunks, np.float64).withColumn(
        "radius", F.lit(math.inf)
    )
    primary_results = materialize(
        select_nearest(_search_cells(index, primary_probes, count, effort))
    )
    radii = primary_results.where(F.col("rank") == count).selectExpr(
        "query_id AS id", "distance AS radius"
    )
    neighbour_probes = _assign_neighbour_cells(
        queries.join(radii, "id", "left"), trunks, effort.reach
    )
    candidates = primary_results.drop("rank").union(
        _search_cells(index, materialize(neighbour_probes), count, effort)
    )
    return select_nearest(candidates).select(
        "query_id", "rank", "neighbour_id", "distance"
    )


def _select_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    rows = vectors.select(F.col(id_column).cast("long"), vector_column).toDF(
        "id", "vector"
    )
    return rows.where(F.col("id").isNotNull() & is_valid_vector())


def _fit_trunks(
    rows: DataFrame, cell_rows: int, max_sampled: int, seed: int
) -> dict[int, Forest]:
    """Fit one partitioning tree for each vector length in the sample."""
    num_cells = rows.count() / cell_rows
    sample = sample_by_length(
        rows, min(max_sampled, math.ceil(num_cells * _SAMPLES_PER_CELL))
    )
    sample_size = sum(map(len, sample.values()))
    return {
        length: Forest.grow(
            np.arange(len(vectors)), vectors, 1, int(sample_size / num_cells), [seed]
        )
        for length, vectors in sample.items()
    }


def _assign_primary_cells(
    rows: DataFrame, trunks: dict[int, Forest], precision: type
) -> DataFrame:
    """Assign each vector to its cell, or to cell 0 if its length was too rare to be sampled."""

    def assign_cells(vectors: Rows) -> Rows:
        for vector_id, components in vectors:
            vector = np.array(components, precision)
            trunk = trunks.get(len(components))
            cell = next(trunk.leaves(vector))[-1] if trunk else 0
            yield len(vector), cell, vector_id, vector.tobytes()

    return map_rows(
        rows, assign_cells, "dimensions int, cell long, id long, vector binary"
    )


def _assign_neighbour_cells(
    queries: DataFrame, trunks: dict[int, Forest], reach: float
) -> DataFrame:
    """Assign each query to the other cells likely to contain a point within its ``radius``.

    Such a point's mean squared offset along a random direction is ``radius**2 / dimensions``.
    Scaling that by 3, plus 1/3 per level of the trunk, covers about 98% of these points.
    """

    def assign_cells(vectors: Rows) -> Rows:
        for query_id, components, radius in vectors:
            if trunk := trunks.get(len(components)):
                vector = np.array(components, float)
                radius = math.inf if radius is None else radius
                threshold = (
                    reach * (3 + trunk.depth / 3) * radius * radius / len(vector)
                )
                candidate_leaves = takewhile(
                    lambda leaf: leaf[0] <= threshold, trunk.leaves(vector)
                )
                for _, _, cell in islice(candidate_leaves, 1, None):
                    yield len(vector), cell, query_id, vector.tobytes(), radius

    schema = "dimensions int, cell long, id long, vector binary, radius double"
    return map_rows(queries, assign_cells, schema)


def _search_cells(
    index: DataFrame, probes: DataFrame, count: int, effort: SearchParams
) -> DataFrame:
    cell_key = F.concat_ws(":", "dimensions", "cell").alias("place")
    forests = index.select(cell_key, F.col("shard").alias("id"), "forest")
    probes = probes.select(cell_key, "id", "vector", "radius")
    probe_blocks = F.ceil(F.count("*") / effort.block_rows).alias("probe_blocks")
    shard_counts = forests.groupBy("place").agg(F.count("*").alias("member_blocks"))
    block_counts = shard_counts.join(probes.groupBy("place").agg(probe_blocks), "place")
    tile_keys = ["place", "member_block", "probe_block"]
    return map_groups(
        replicate_to_tiles(forests, probes, block_counts, "place").select(
            *tile_keys, "is_probe", "forest", "id", "vector", "radius"
        ),
        tile_keys,
        partial(_search_tile, count=count, search_points=effort.search_points),
        "query_id long, neighbour_id long, distance double",
        order=["is_probe"],
    )


def _search_tile(_tile: tuple, rows: Rows, count: int, search_points: int) -> Rows:
    forests = []
    for is_probe, forest_bytes, query_id, vector, radius in rows:
        if not is_probe:
            forests.append(Forest.from_bytes(forest_bytes))
            continue
        for forest in forests:
            seen = {query_id}
            for neighbour_id, distance in zip(
                *forest.search(np.frombuffer(vector), search_points)
            ):
                if distance > radius or len(seen) > count:
                    break
                if neighbour_id not in seen:
                    seen.add(neighbour_id)
                    yield query_id, neighbour_id, distance
