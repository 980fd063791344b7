"""Tests for connected components, root tracing and Markov chains against Python references."""

from collections import Counter, defaultdict
from itertools import zip_longest
from random import Random

import numpy as np
import pytest

from civitally.operators.chains import expected_steps
from civitally.operators.graph import connected_components, trace_roots
from civitally.plans.judgments import expected_further_hearings
from tests.compare import run_reference_sql
from tests.tables import collect_by_key


def groups(labels: dict) -> set[frozenset]:
    nodes_by_label = defaultdict(set)
    for node, label in labels.items():
        nodes_by_label[label].add(node)
    return set(map(frozenset, nodes_by_label.values()))


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = Random(0)
    edges = [
        *((node, node + 1) for node in range(300)),
        *((-1, -leaf) for leaf in range(2, 500)),
        *((rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)),
        (5000, 5000),
    ]
    labels = {node: node for edge in edges if edge[0] != edge[1] for node in edge}
    for src, dst in edges:
        src_label, dst_label = labels.get(src), labels.get(dst)
        labels = {
            node: dst_label if label == src_label else label
            for node, label in labels.items()
        }

    df = connected_components(
        spark.createDataFrame([*edges, (6000, None)], "a LONG, b LONG")
    )
    assert groups(collect_by_key(df, "node", "component")) == groups(labels)


@pytest.mark.parametrize("length", [1, 2, 3, 64, 65])
def test_trace_roots_resolves_chains_and_returns_null_for_cycles(spark, length):
    chain = [(node, node - 1) for node in range(1, length + 1)]
    cycles = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -4), (-6, -5)]
    roots_df = trace_roots(
        spark.createDataFrame(chain + cycles, "child LONG, parent LONG")
    )
    assert collect_by_key(roots_df, "node", "root", "depth") == {
        **{node: (0, node) for node, _ in chain},
        **{node: (None, None) for node, _ in cycles},
    }


def count_transitions(walks: list[tuple]) -> Counter:
    return Counter(
        (chain, *pair) for chain, walk in walks for pair in zip_longest(walk, walk[1:])
    )


def solve_reference(transitions: Counter) -> dict:
    visits = Counter(transition[:2] for transition in transitions.elements())
    index = {state: i for i, state in enumerate(visits)}
    probabilities = np.zeros((len(index), len(index)))
    for (chain, state, next_state), count in transitions.items():
        if next_state is not None:
            probabilities[index[chain, state], index[chain, next_state]] = (
                count / visits[chain, state]
            )
    expected = np.linalg.solve(
        np.eye(len(index)) - probabilities, probabilities.sum(axis=1)
    )
    return {
        state: (visits[state], pytest.approx(expected[index[state]], 1e-9))
        for state in index
    }


def make_transitions_df(spark, transitions: Counter):
    rows = [(*transition, count) for transition, count in transitions.items()]
    return spark.createDataFrame(
        rows, "chain STRING, state STRING, next_state STRING, count LONG"
    )


def test_expected_steps_for_short_long_and_cyclic_walks(spark):
    rng = Random(0)
    walks = [
        (chain, rng.choices("aaabbcdefg", k=rng.randint(1, 8))) for chain in "xy" * 20
    ]
    walks += [
        ("x", ["alone"]),
        ("z", ["again"] * 500),
        ("circle", list("abc") * 20_000),
    ]
    transitions = count_transitions([*walks, ("line", list(map(str, range(1_000))))])
    actual = expected_steps(make_transitions_df(spark, transitions)).collect()
    assert {row[:2]: row[2:] for row in actual} == solve_reference(transitions)


def test_expected_steps_for_thousands_of_connected_states(spark):
    rng = Random(1)
    states = list(map(str, range(5_000)))
    transitions = count_transitions(
        [("x", rng.choices(states, k=50)) for _ in range(1_000)]
    )
    actual = expected_steps(make_transitions_df(spark, transitions)).collect()
    assert {row[:2]: row[2:] for row in actual} == solve_reference(transitions)


def test_expected_steps_raises_when_not_converged(spark):
    transitions = count_transitions([("line", list(map(str, range(1_000))))])
    with pytest.raises(Exception, match="not settled after 300 passes"):
        expected_steps(
            make_transitions_df(spark, transitions), max_passes=300
        ).collect()


@pytest.mark.parametrize("tables", ["typical", "messy"])
def test_expected_further_hearings(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    transitions = count_transitions(run_reference_sql("judgment_sequences", source_dir))
    actual = expected_further_hearings(spark, source_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == solve_reference(transitions)
