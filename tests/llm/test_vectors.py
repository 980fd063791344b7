"""Tests for nearest-neighbour search and near-duplicate detection against brute-force results."""

import numpy as np
import pyarrow.parquet
import pytest

from civitally.llm.blocks import MAX_BROADCAST_BYTES_KEY
from civitally.llm.jobs import embedding_duplicates, embedding_neighbours
from civitally.llm.neighbours import SearchParams, build_index, nearest_neighbours
from civitally.llm.pivots import PivotIndex, link_similar_vectors
from civitally.llm.projection_trees import Forest
from tests.llm.rows import make_df
from tests.tables import collect_by_key

SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("-inf")],
]


def units(rng: np.random.Generator, count: int) -> np.ndarray:
    vectors = rng.standard_normal((count, 64))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_neighbours_have_exact_distances_and_high_recall(spark, large):
    embeddings = pyarrow.parquet.read_table(f"{large}/embeddings.parquet").sort_by(
        "vec_id"
    )
    vectors = np.array(embeddings["embedding"].to_pylist())
    result = embedding_neighbours(spark, large).toPandas()
    recalls = []
    for query_id, group in result.groupby("query_id"):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        assert (
            list(group["rank"]) == list(range(1, 11))
            and group.score.is_monotonic_increasing
        )
        np.testing.assert_allclose(group.score, distances[group.vec_id], rtol=1e-12)
        recalls.append(np.isin(np.argsort(distances)[1:11], group.vec_id).mean())
    assert len(recalls) == len(vectors) // 100 and np.mean(recalls) >= 0.95


def test_full_cell_of_random_vectors_has_high_recall_without_full_scan():
    rng = np.random.default_rng(1)
    vectors = units(rng, 16_384)
    forest = Forest.grow(
        np.arange(len(vectors)), vectors, trees=64, leaf_size=16, seed=[0]
    )
    recalls = []
    for query in units(rng, 60):
        ids, _ = forest.search(query, 8_192)
        assert len(ids) < 0.45 * len(vectors)
        recalls.append(np.isin(np.argsort(-vectors @ query)[:10], ids[:10]).mean())
    assert np.mean(recalls) >= 0.9


def test_finds_neighbours_across_cell_boundaries(spark):
    rng = np.random.default_rng(4)
    clustered = np.repeat(units(rng, 100), 20, axis=0) + 0.3 * units(rng, 2_000)
    vectors = np.concatenate([clustered, units(rng, 2_000)])
    df = make_df(
        spark, [(key, vector, 0) for key, vector in enumerate(vectors.tolist())], SCHEMA
    )
    index = build_index(df, trees=2, cell_rows=100)
    result = nearest_neighbours(index, df.where("vec_id % 40 = 0")).toPandas()
    recalls = [
        np.isin(
            np.argsort(np.linalg.norm(vectors - vectors[query_id], axis=1))[1:11], ids
        ).mean()
        for query_id, ids in result.groupby("query_id").neighbour_id
    ]
    assert (
        index.count() > 64 and min(np.mean(recalls[:50]), np.mean(recalls[50:])) >= 0.95
    )


def test_search_handles_edge_case_rows_across_shards_and_blocks(spark, configure):
    configure({MAX_BROADCAST_BYTES_KEY: "0"})
    rows = [
        *((vec_id, [1.0, 1.0], 0) for vec_id in range(30)),
        (3, [1.0, 1.0], 0),
        (None, [1.0, 1.0], 0),
        (40, [4.0, 5.0], None),
        (41, [1.0, 1.0, 1.0], 0),
        *((50 + i, vector, 0) for i, vector in enumerate(INVALID_VECTORS)),
    ]
    df = make_df(spark, rows, SCHEMA)
    index = build_index(df, cell_rows=8, leaf_size=1)
    queries = df.where("vec_id IS NULL OR vec_id IN (1, 3) OR vec_id >= 40")
    result = nearest_neighbours(
        index, queries, count=2, effort=SearchParams(block_rows=2)
    )
    assert sorted(result.collect()) == [
        *[(1, 1, 0, 0.0), (1, 2, 2, 0.0)],
        *[(3, 1, 0, 0.0), (3, 2, 1, 0.0)],
        *[(40, 1, 0, 5.0), (40, 2, 1, 5.0)],
    ]


def brute_force_links(vectors: np.ndarray, labels: np.ndarray) -> dict:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    edges = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    min_ids = np.arange(len(vectors))
    while not np.array_equal(
        updated := np.where(edges, min_ids, len(min_ids)).min(axis=1), min_ids
    ):
        min_ids = updated
    return dict(enumerate(zip(edges.sum(axis=1) - 1, min_ids)))


def test_tiled_links_match_brute_force_for_dense_cluster_chain_and_duplicates(
    spark, configure
):
    configure({MAX_BROADCAST_BYTES_KEY: "0"})
    rng = np.random.default_rng(2)
    dense = units(rng, 1) + 0.1 * units(rng, 200)
    angles = 0.3 * np.arange(8)[:, None]
    chain = np.cos(angles) * np.eye(64)[0] + np.sin(angles) * np.eye(64)[1]
    vectors = np.concatenate(
        [units(rng, 200), dense, chain, [dense[0]] * 100, 7 * chain[:1]]
    )
    vectors, labels = rng.permutation(vectors), rng.choice([0, 0, 0, 1], len(vectors))
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    singletons = [
        (-1 - i, vector, 0) for i, vector in enumerate([*INVALID_VECTORS, [1.0]])
    ]
    singletons += [(vec_id, dense[0].tolist(), None) for vec_id in (-20, -21)]
    df = make_df(
        spark, [*rows, *singletons, rows[0], (None, dense[0].tolist(), 0)], SCHEMA
    )

    result = link_similar_vectors(df, index=PivotIndex(block_rows=40))
    expected = brute_force_links(vectors, labels) | {
        key: (0, key) for key, _, _ in singletons
    }
    assert collect_by_key(result, "id", "n_links", "component_id") == expected


def test_links_pairs_just_above_threshold_but_not_just_below(spark):
    rng = np.random.default_rng(3)
    base = units(rng, 1_000)
    orthogonal = units(rng, 1_000)
    orthogonal -= base * (base * orthogonal).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    cosines = np.repeat([0.930001, 0.929999], 500)[:, None]
    vectors = np.concatenate(
        [base, cosines * base + np.sqrt(1 - cosines**2) * orthogonal]
    )
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors.tolist())]
    link_counts = collect_by_key(
        link_similar_vectors(make_df(spark, rows, SCHEMA)), "id", "n_links"
    )
    assert np.mean([link_counts[vec_id] for vec_id in range(500)]) >= 0.99
    assert not any(link_counts[vec_id] for vec_id in range(500, 1_000))


def test_deduplication_keeps_all_unrelated_vectors(spark, typical):
    assert (
        embedding_duplicates(spark, typical).where("kept AND n_links = 0").count()
        == 500
    )


@pytest.mark.parametrize(
    "operator",
    [link_similar_vectors, lambda df: nearest_neighbours(build_index(df), df)],
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_df(spark, [], SCHEMA)).collect() == []
