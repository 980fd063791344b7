"""Group linked duplicates into connected components labelled by their minimum id."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.operators.graph import connected_components
from civitally.operators.joins import lookup_join
from civitally.sources.scratch import materialize


def assign_component_ids(
    links: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return ``id`` and ``class_id``, its component's minimum id, for each id linked to another.

    ``links`` is a two-column edge list, hashed into partitions of about ``links_per_task`` edges.
    Each is reduced locally to star graphs, which are then merged by distributed contraction.
    """
    links = materialize(links.toDF("id", "other").where("id != other"))
    n_partitions = links.count() // links_per_task + 1
    partitioned = links.withColumn(
        "part", F.pmod(F.xxhash64("id", "other"), F.lit(n_partitions))
    )
    star_edges = materialize(
        partitioned.groupBy("part").applyInArrow(
            _local_components, "id long, class_id long"
        )
    )
    if n_partitions == 1:
        return star_edges
    components = materialize(connected_components(star_edges))
    min_ids = components.groupBy("component").agg(F.min("node").alias("class_id"))
    return lookup_join(components, min_ids, "component").select(
        F.col("node").alias("id"), "class_id"
    )


def merge_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the components of each pair of ``left`` and ``right`` indices.

    ``roots`` maps each index to the minimum index in its component and is updated in place.
    """
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _local_components(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["id"].to_numpy(), links["other"].to_numpy()])
    ids, indices = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(ids))
    merge_components(roots, *np.split(indices, 2))
    return pa.table({"id": ids, "class_id": ids[roots]})
