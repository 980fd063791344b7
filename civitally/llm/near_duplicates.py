"""Near-duplicate detection using Order MinHash buckets, verified by sequence alignment.

Finds the same classes as aligning all pairs in every bucket, without generating all the pairs:

1. Collapse exact duplicates to a single representative.
2. Align each bucket member with the bucket's leader, its most representative member. This resolves
   a group of near-duplicates of any size in linear time.
3. In buckets that still contain multiple classes, prune texts that share too few shingles with
   other classes for any alignment to succeed. This resolves texts that only share a passage.
4. Compare the remaining texts outside a bucket's largest class with the whole bucket, in tiles.
"""

from functools import lru_cache, partial
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.llm.blocks import broadcast_join_if_small, replicate_to_tiles
from civitally.llm.columns import text_or_empty
from civitally.llm.components import assign_component_ids
from civitally.llm.order_minhash import OrderMinHash, Shingles
from civitally.llm.tasks import Rows, map_groups, map_rows
from civitally.operators.joins import lookup_join
from civitally.sources.scratch import materialize

_LINK_SCHEMA = "id long, other long"
_ROW_OVERHEAD_BYTES = 200
_FIRST_SURROGATE_ID = 1 << 62


def near_duplicate_classes(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    method: OrderMinHash = OrderMinHash(),
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Return each document's ``id`` and ``class_id``, the lowest id in its connected component.

    Null text is treated as empty, and empty texts are duplicates of each other. Rows with a null id
    are dropped. Rows that share an id are one document, which can match on any of their texts. Each
    tile in the final step holds about ``block_bytes`` of text per side. Texts are never truncated,
    empty input returns no rows, and other columns are ignored.
    """
    texts = documents.select(F.col(id_column).cast("long"), text_or_empty(text_column))
    texts = texts.toDF("id", "text").where("id IS NOT NULL")
    return _classes_with_counts(texts, method, block_bytes).select("id", "class_id")


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    method: OrderMinHash = OrderMinHash(),
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Keep the lowest-id document in each of the ``near_duplicate_classes``, with all columns.

    If several rows share a retained id, one is chosen deterministically. A row with a null id gets
    a surrogate id (a hash of its text, offset by 2**62), so it is kept unless it is a duplicate.
    """
    text = text_or_empty(text_column)
    surrogate_id = (
        F.pmod(F.xxhash64(text), F.lit(_FIRST_SURROGATE_ID)) + _FIRST_SURROGATE_ID
    )
    doc_id = F.coalesce(F.col(id_column).cast("long"), surrogate_id)
    texts = documents.select(doc_id, text).toDF("id", "text")
    rows = documents.select(doc_id, F.struct("*")).toDF("id", "row")
    classes = _classes_with_counts(texts, method, block_bytes)
    duplicates = materialize(classes.where("id != class_id OR count > 1"))
    unique_rows = broadcast_join_if_small(
        rows, duplicates.select("id"), "id", "left_anti"
    )
    repeated_id_rows = broadcast_join_if_small(
        rows, duplicates.where("id = class_id").select("id"), "id", "left_semi"
    )
    deduplicated = repeated_id_rows.groupBy("id").agg(
        F.min_by("row", F.md5(F.to_json("row")))
    )
    return unique_rows.union(deduplicated).select("row.*")


def _classes_with_counts(
    texts: DataFrame, method: OrderMinHash, block_bytes: int
) -> DataFrame:
    """Return each ``id`` with its ``class_id`` and row ``count``."""
    schema = "id long, digest binary, buckets array<long>"
    sketches = materialize(
        map_rows(texts, partial(_compute_sketches, method=method), schema)
    )

    digests = sketches.groupBy("digest").agg(
        F.min("id").alias("original"), F.count("*").alias("n")
    )
    annotated = broadcast_join_if_small(
        sketches, digests.where("n > 1").drop("n"), "digest", "left"
    )
    exact_duplicates = (
        annotated.where("id != original").select("id", "original").distinct()
    )

    members = _filter_shared_buckets(
        annotated.where("original IS NULL OR id = original")
    )
    texts = materialize(
        broadcast_join_if_small(
            texts, members.select("id"), "id", "left_semi"
        ).distinct()
    )
    classes = assign_component_ids(_verify_leader_links(members, texts, method))
    unresolved = _find_unresolved_texts(_with_class_id(members, classes), texts)
    pools = _pool_by_largest_class(_filter_by_shingle_overlap(unresolved, method))
    links = _find_remaining_links(pools, method, block_bytes)

    classes = assign_component_ids(exact_duplicates.union(classes).union(links))
    return _with_class_id(sketches.groupBy("id").count(), classes)


def _compute_sketches(texts: Rows, method: OrderMinHash) -> Rows:
    for doc_id, text in texts:
        shingles = method.shingles(text)
        yield doc_id, shingles.digest(), method.buckets(shingles)


def _explode_buckets(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", F.explode("buckets")).drop("buckets")


def _with_class_id(rows: DataFrame, classes: DataFrame) -> DataFrame:
    return rows.join(classes, "id", "left").withColumn(
        "class_id", F.coalesce("class_id", "id")
    )


def _filter_multi_class_groups(rows: DataFrame, key: str) -> DataFrame:
    is_multi_class = (F.min("class_id") != F.max("class_id")).alias("mixed")
    return lookup_join(
        rows,
        rows.groupBy(key).agg(is_multi_class).where("mixed").select(key),
        key,
        "left_semi",
    )


def _filter_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return ids that share buckets, with those ``buckets`` and their total size as ``company``."""
    postings = _explode_buckets(sketches.select("id", "buckets"))
    shared_postings = lookup_join(
        postings, postings.groupBy("bucket").count().where("count > 1"), "bucket"
    )
    return materialize(
        shared_postings.groupBy("id").agg(
            F.collect_set("bucket").alias("buckets"), F.sum("count").alias("company")
        )
    )


def _verify_leader_links(
    members: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    def verify_pairs(pairs: Rows) -> Rows:
        get_shingles = lru_cache(maxsize=4)(method.shingles)
        for doc_id, leader, text, leader_text in pairs:
            if method.are_near(get_shingles(text), get_shingles(leader_text)):
                yield doc_id, leader

    postings = _explode_buckets(members)
    leader = F.max_by("id", F.struct("company", "id")).alias("leader")
    with_leader = lookup_join(
        postings, postings.groupBy("bucket").agg(leader), "bucket"
    )
    pairs = with_leader.where("id != leader").select("id", "leader").distinct()
    pairs = lookup_join(
        lookup_join(pairs, texts, "id"), texts.toDF("leader", "leader_text"), "leader"
    )
    return map_rows(
        pairs.select("id", "leader", "text", "leader_text"), verify_pairs, _LINK_SCHEMA
    )


def _find_unresolved_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the texts in buckets that contain multiple classes, with those ``buckets``."""
    postings = _filter_multi_class_groups(_explode_buckets(members), "bucket")
    buckets_by_id = postings.groupBy("id").agg(
        F.min("class_id").alias("class_id"), F.collect_list("bucket").alias("buckets")
    )
    return materialize(buckets_by_id.join(texts, "id"))


def _filter_by_shingle_overlap(
    unresolved: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Keep the texts that share enough shingles with all other classes combined."""

    def label_shingles(texts: Rows) -> Rows:
        for doc_id, class_id, text in texts:
            labelled = method.shingles(text).labelled.view(np.int64)
            yield doc_id, class_id, int(method.least_shared(len(labelled))), labelled

    schema = "id long, class_id long, needed long, shingles array<long>"
    shingles = map_rows(
        unresolved.select("id", "class_id", "text"), label_shingles, schema
    ).select("id", "class_id", "needed", F.explode("shingles").alias("shingle"))
    overlaps = (
        _filter_multi_class_groups(shingles, "shingle").groupBy("id", "needed").count()
    )
    return broadcast_join_if_small(
        unresolved, overlaps.where("count >= needed").select("id"), "id", "left_semi"
    )


def _pool_by_largest_class(texts: DataFrame) -> DataFrame:
    """Group the texts in the remaining multi-class buckets by each bucket's ``largest`` class.

    A large class spans many buckets with nearly the same members; pooling searches it only once.
    """
    postings = _explode_buckets(texts.drop("text"))
    largest_class = F.max_by("class_id", F.struct("count", "class_id")).alias("largest")
    buckets = postings.groupBy("bucket", "class_id").count().groupBy("bucket")
    multi_class_buckets = buckets.agg(
        largest_class, F.count("*").alias("classes")
    ).where("classes > 1")
    pooled = (
        lookup_join(postings, multi_class_buckets, "bucket")
        .select("largest", "id")
        .distinct()
    )
    return materialize(pooled.join(texts.drop("buckets"), "id"))


def _find_remaining_links(
    pools: DataFrame, method: OrderMinHash, block_bytes: int
) -> DataFrame:
    is_probe = F.col("class_id") != F.col("largest")
    size_in_blocks = (F.octet_length("text") + _ROW_OVERHEAD_BYTES) / block_bytes
    block_counts = pools.groupBy("largest").agg(
        F.least(F.ceil(F.sum(size_in_blocks)), F.count("*")).alias("member_blocks"),
        F.least(F.ceil(F.sum(F.when(is_probe, size_in_blocks))), F.count("*")).alias(
            "probe_blocks"
        ),
    )
    tile_keys = ["largest", "member_block", "probe_block"]
    tiles = replicate_to_tiles(pools, pools.where(is_probe), block_counts, "largest")
    tiles = tiles.select(*tile_keys, "is_probe", "class_id", "text")
    find_links = partial(_find_tile_links, method=method)
    return map_groups(
        tiles, tile_keys, find_links, _LINK_SCHEMA, order=["is_probe"]
    ).distinct()


def _find_tile_links(_tile: tuple, rows: Rows, method: OrderMinHash) -> Rows:
    """Link each probe's class to every other class with a near-duplicate among the members."""
    member_index = None
    for is_probe, group in groupby(rows, lambda row: row[0]):
        texts = ((class_id, method.shingles(text)) for _, class_id, text in group)
        if not is_probe:
            member_index = _ShingleIndex(texts)
        elif member_index:
            for class_id, shingles in texts:
                linked_classes = {class_id}
                for other_class, other_shingles in member_index.overlapping(
                    shingles, method
                ):
                    if other_class not in linked_classes and method.are_near(
                        shingles, other_shingles
                    ):
                        linked_classes.add(other_class)
                        yield class_id, other_class


class _ShingleIndex:
    """An index of a block's texts and their classes, for counting shingles shared with a probe."""

    def __init__(self, texts: Rows):
        self._texts = list(texts)
        self._lengths = np.array([len(shingles) for _, shingles in self._texts])
        labelled = np.concatenate([shingles.labelled for _, shingles in self._texts])
        self._distinct, self._codes = np.unique(labelled, return_inverse=True)

    def overlapping(self, probe: Shingles, method: OrderMinHash) -> Rows:
        """Return members that share enough shingles with the probe to be alignment candidates."""
        positions = np.searchsorted(self._distinct, probe.labelled) % len(
            self._distinct
        )
        in_probe = np.zeros(len(self._distinct), np.int32)
        in_probe[positions[self._distinct[positions] == probe.labelled]] = 1
        overlaps = np.add.reduceat(
            in_probe[self._codes], np.cumsum(self._lengths) - self._lengths
        )
        is_candidate = overlaps >= method.least_shared(
            np.maximum(self._lengths, len(probe))
        )
        return (self._texts[i] for i in np.flatnonzero(is_candidate))
