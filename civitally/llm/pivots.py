"""Near-duplicate vector detection using a pivot-permutation index.

Each vector's signature is its nearest pivots in order, and the vector is added to the posting lists
of the first few. Two vectors are a candidate pair if they share a posting list and enough signature
pivots. Candidates are verified by exact cosine similarity. Each posting list emits a count and one
edge per member rather than all pairs, and long lists are processed in tiles.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.functions import ColumnOrName
from civitally.llm.blocks import broadcast_join_if_small, explode_blocks, assign_block
from civitally.llm.columns import fingerprint
from civitally.llm.components import assign_component_ids, merge_components
from civitally.llm.tasks import Rows, chunked, map_groups, map_rows
from civitally.llm.vectors import is_valid_vector, infer_vector_dtype, sample_by_length
from civitally.sources.scratch import materialize

_POSTING_LIST_KEYS = ["label", "dimensions", "pivot"]
_COLUMN_BATCH_SIZE = 256


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    For n vectors, pivots are chosen from a sample of size 4 * sqrt(n), capped at ``max_pivots``.
    A signature has ``described`` pivots, and the first ``posted`` determine the vector's posting
    lists. Candidate pairs have at least ``shared`` pivots in common. Posting lists are split into
    blocks of about ``block_rows`` rows, and every pair of blocks is compared.
    """

    max_pivots: int = 16_384
    described: int = 24
    posted: int = 8
    shared: int = 4
    block_rows: int = 8_192


def link_similar_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label: ColumnOrName = "label",
    *,
    threshold: float = 0.93,
    index: PivotIndex = PivotIndex(),
) -> DataFrame:
    """Link vectors with the same label and dimension whose cosine similarity is >= ``threshold``.

    Returns one row per ``id`` with ``n_links``, the number of directly linked vectors, and
    ``component_id``, the minimum id in its connected component. Pass a constant as ``label`` to
    compare all rows.

    Rows with a null label are never linked, nor are vectors that are null, empty, all zero or
    contain a null or non-finite element. Rows with a null id are dropped. Duplicate ids are
    deduplicated to their smallest valid vector. Empty input returns no rows, and other columns are
    ignored.
    """
    input_df = vectors.select(F.col(id_column).cast("long"), vector_column, label)
    input_df = input_df.toDF("id", "vector", "label").where("id IS NOT NULL")
    precision = infer_vector_dtype(input_df)
    valid_df = materialize(
        input_df.where(F.col("label").isNotNull() & is_valid_vector())
        .groupBy("id")
        .agg(
            F.min(
                F.struct("vector", F.col("label").cast("string").alias("label"))
            ).alias("row")
        )
        .select("id", "row.*", fingerprint("row").alias("content"))
    )
    points = _index_distinct_vectors(
        valid_df, _choose_pivots(valid_df, threshold, index), index, precision
    )
    tile_links = materialize(
        map_groups(
            _build_tiles(points, index),
            [*_POSTING_LIST_KEYS, "first_block", "second_block"],
            partial(
                _find_tile_links, threshold=threshold, index=index, precision=precision
            ),
            "point long, links long, root long",
            order=["id"],
        )
    )
    link_counts = tile_links.groupBy("point").agg(F.sum("links").alias("links"))
    components = assign_component_ids(
        tile_links.select("point", "root").distinct()
    ).toDF("point", "class_id")
    links_by_content = (
        points.select("content", F.col("id").alias("point"), "copies")
        .join(link_counts.join(components, "point"), "point", "left")
        .selectExpr(
            "content",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(class_id, point) AS component_id",
        )
        .where("n_links > 0")
    )
    links_by_id = broadcast_join_if_small(
        valid_df.select("id", "content"), links_by_content, "content"
    )
    return (
        input_df.select("id")
        .distinct()
        .join(links_by_id, "id", "left")
        .selectExpr(
            "id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, id) AS component_id",
        )
    )


def _choose_pivots(
    df: DataFrame, threshold: float, index: PivotIndex
) -> dict[int, np.ndarray]:
    """Sample unit-vector pivots per dimension, at least twice the threshold angle apart.

    Closely spaced pivots in a dense cluster would scatter its members across many posting lists.
    """
    sample_size = min(index.max_pivots, math.ceil(4 * math.sqrt(df.count())))
    max_similarity = math.cos(min(math.pi, 2 * math.acos(threshold)))
    pivots = {}
    for dim, sample in sample_by_length(df, sample_size).items():
        unit_vectors = _l2_normalize(sample).astype(np.float32)
        n_selected = 0
        for candidate in unit_vectors:
            if not (unit_vectors[:n_selected] @ candidate >= max_similarity).any():
                unit_vectors[n_selected] = candidate
                n_selected += 1
        pivots[dim] = unit_vectors[:n_selected]
    return pivots


def _index_distinct_vectors(
    df: DataFrame, pivots: dict[int, np.ndarray], index: PivotIndex, precision: type
) -> DataFrame:
    """Deduplicate identical vectors and compute the pivot signature of each."""

    def compute_signatures(points: Rows) -> Rows:
        for batch in chunked(points):
            for dim in {len(point[-1]) for point in batch}:
                dim_points = [point for point in batch if len(point[-1]) == dim]
                matrix = np.array([point[-1] for point in dim_points], precision)
                # Vectors whose dimension is too rare to be sampled share a single posting list.
                dim_pivots = pivots.get(dim, np.ones((1, dim)))
                signatures = _nearest_pivots(matrix, dim_pivots, index.described)
                for point, vector, signature in zip(dim_points, matrix, signatures):
                    posting_pivots = signature[: index.posted]
                    yield *point[
                        :-1
                    ], dim, vector.tobytes(), signature.tobytes(), posting_pivots

    distinct_df = df.groupBy("content", "label").agg(
        F.min("id"), F.count("*"), F.first("vector")
    )
    schema = (
        "content string, label string, id long, copies long, dimensions int, vector binary, "
        "description binary, lists array<int>"
    )
    return materialize(map_rows(distinct_df, compute_signatures, schema))


def _nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    neg_similarity = -(_l2_normalize(vectors).astype(np.float32) @ pivots.T)
    nearest = np.argpartition(neg_similarity, min(count, len(pivots)) - 1, axis=1)[
        :, :count
    ]
    order = np.argsort(np.take_along_axis(neg_similarity, nearest, axis=1), axis=1)
    return np.take_along_axis(nearest, order, axis=1).astype(np.int32)


def _build_tiles(points: DataFrame, index: PivotIndex) -> DataFrame:
    postings = points.withColumn("pivot", F.explode("lists"))
    block_counts = postings.groupBy(*_POSTING_LIST_KEYS).agg(
        F.ceil(F.count("*") / index.block_rows).alias("blocks")
    )
    joined_df = broadcast_join_if_small(
        postings, block_counts.where("blocks > 1"), _POSTING_LIST_KEYS, "left"
    ).fillna({"blocks": 1})
    replicated_df = joined_df.withColumn("block", assign_block("blocks")).withColumn(
        "met", explode_blocks("blocks")
    )
    return replicated_df.select(
        *_POSTING_LIST_KEYS,
        F.least("block", "met").alias("first_block"),
        F.greatest("block", "met").alias("second_block"),
        *("id", "copies", "block", "vector", "description"),
    )


def _find_tile_links(
    tile: tuple, members: Rows, threshold: float, index: PivotIndex, precision: type
) -> Rows:
    """Yield each linked member's id, link count and minimum connected id within the tile.

    A pair that shares several posting lists is counted only for the lowest-numbered pivot.
    """
    *_, pivot, first_block, second_block = tile
    ids, copy_counts, blocks, vectors, signature_bytes = zip(*members)
    copy_counts = np.array(copy_counts)
    blocks = np.array(blocks)
    unit_vectors = _l2_normalize(
        np.frombuffer(b"".join(vectors), precision).reshape(len(ids), -1)
    )
    pivot_ids = np.frombuffer(b"".join(signature_bytes), np.int32)
    unique_pivots, signatures = np.unique(pivot_ids, return_inverse=True)
    signatures = signatures.reshape(len(ids), -1)
    posting_pivots = signatures[:, : index.posted]
    link_counts = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))

    rows = np.flatnonzero(blocks == first_block)
    all_columns = np.flatnonzero(blocks == second_block)
    for columns in map(np.array, chunked(all_columns, _COLUMN_BATCH_SIZE)):
        shared_counts = _count_shared_pivots(
            signatures[rows], signatures[columns], np.ones(len(unique_pivots), bool)
        )
        is_candidate = shared_counts >= min(index.shared, signatures.shape[1])
        is_candidate &= (
            _count_shared_pivots(
                posting_pivots[rows], posting_pivots[columns], unique_pivots < pivot
            )
            == 0
        )
        if first_block == second_block:
            is_candidate &= rows[:, None] < columns
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        left, right = rows[row_mask], columns[column_mask]
        is_similar = unit_vectors[left] @ unit_vectors[right].T >= threshold
        row, column = np.nonzero(is_similar & is_candidate[row_mask][:, column_mask])
        np.add.at(link_counts, left[row], copy_counts[right[column]])
        np.add.at(link_counts, right[column], copy_counts[left[row]])
        merge_components(roots, left[row], right[column])
    for member in np.flatnonzero(link_counts):
        yield ids[member], link_counts[member], ids[roots[member]]


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, pivot_mask: np.ndarray
) -> np.ndarray:
    """Count the pivots in ``pivot_mask`` shared by each pair of left and right signatures."""
    inverted_index = np.zeros(
        (len(pivot_mask), len(right)), np.min_scalar_type(left.shape[1])
    )
    inverted_index[right, np.arange(len(right))[:, None]] = pivot_mask[right]
    return sum(inverted_index[pivots] for pivots in left.T)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
