"""Tests that raking meets its target margins and sampling follows the fitted probabilities."""

import re
from random import Random

import numpy as np
import pytest

from civitally.llm.jobs import document_mix
from civitally.llm.mixing import Margin, RakingConfig, calibrate, keyword_topic, mix
from tests.llm.rows import make_documents_df, plan, make_df
from tests.tables import collect_by_key

SCHEMA = "doc_id long, source string, lang string, topic string, words long"


def make_cells_df(spark, tokens_by_cell: dict[str, float]):
    """Create a DataFrame of token counts per cell. Each letter of a key is one margin's value."""
    rows = [(list(key), float(count)) for key, count in tokens_by_cell.items()]
    return spark.createDataFrame(rows, "cell array<string>, tokens double")


def collect_probabilities(calibrated_df) -> dict[str, float]:
    return {"".join(row.cell): row.probability for row in calibrated_df.collect()}


def test_three_margins_are_met_in_expectation_and_in_sample(spark):
    rng = Random(0)
    rows = []
    for doc_id in range(30_000):
        source = rng.choice(["web", "web", "web", "books", None])
        lang = rng.choice(
            ["en", "de"] if source == "books" else ["en", "en", "en", "de"]
        )
        rows.append((doc_id, source, lang, rng.choice("aab"), rng.randint(0, 99)))
    targets = {
        "source": {"web": 0.4, "books": 0.4, "": 0.2},
        "lang": {"en": 0.6, "de": 0.4},
        "topic": {"a": 0.5, "b": 0.5},
    }
    margins = [Margin(column, weights) for column, weights in targets.items()]
    mixed = mix(make_df(spark, rows, SCHEMA), margins, "words", fraction=0.25)
    assert not re.search("Python|Pandas|MapInArrow", plan(mixed))

    result = (
        mixed.select("document.*", "probability", "selected")
        .toPandas()
        .fillna({"source": ""})
    )
    budget = 0.25 * result.words.sum()
    for column, target_shares in targets.items():
        for row_weights, tolerance in (
            (result.probability, 1e-3),
            (result.selected, 0.03),
        ):
            actual_shares = (result.words * row_weights).groupby(
                result[column]
            ).sum() / budget
            assert actual_shares.to_dict() == pytest.approx(
                target_shares, abs=tolerance
            )


@pytest.mark.parametrize("cells_per_task", [100, 1])
def test_raking_matches_iterative_proportional_fitting(spark, cells_per_task):
    tokens = np.array([[50.0, 30.0], [10.0, 10.0]])
    fitted = tokens.copy()
    for _ in range(50):
        fitted *= 10 / fitted.sum(axis=1, keepdims=True)
        fitted *= np.array([15, 5]) / fitted.sum(axis=0)
    cells = ["ax", "ay", "bx", "by"]
    margins = [Margin("first"), Margin("second", {"x": 3, "y": 1})]
    config = RakingConfig(tolerance=1e-2, cells_per_task=cells_per_task)
    result = calibrate(
        make_cells_df(spark, dict(zip(cells, tokens.flat))), margins, 0.2, config
    )
    assert collect_probabilities(result) == pytest.approx(
        dict(zip(cells, (fitted / tokens).flat)), 1e-3
    )


def test_undersized_stratum_is_fully_sampled_and_shortfall_is_redistributed(spark):
    margin = Margin("source", {"a": 1, "b": 1, "c": 2, "e": 1}, default=0)
    cells_df = make_cells_df(spark, {"a": 10, "b": 300, "c": 600, "d": 90, "e": 0})
    with pytest.warns(UserWarning, match="off by 0.225"):
        result = calibrate(cells_df, [margin], 0.4)
    expected = {"a": 1, "b": 130 / 300, "c": 260 / 600, "d": 0}
    assert collect_probabilities(result.where("tokens > 0")) == pytest.approx(
        expected, 1e-3
    )


def test_conflicting_margins_warn_and_last_takes_precedence(spark):
    margins = [Margin("source", {"a": 1, "b": 1}), Margin("lang", {"x": 1, "y": 4})]
    with pytest.warns(UserWarning, match="off by 0.300"):
        result = calibrate(
            make_cells_df(spark, {"ax": 100, "bx": 100, "by": 200}), margins, 0.25
        )
    assert collect_probabilities(result) == pytest.approx(
        {"ax": 0.2, "bx": 0, "by": 0.4}, abs=1e-4
    )


def test_sampling_covers_edge_case_rows_and_is_deterministic_by_id(spark):
    rows = [(i % 50, "web", "en", "a", 5) for i in range(100)]
    rows += [(None, None, None, None, None), (70, "web", "en", "a", -3)]
    input_df = make_df(spark, rows, SCHEMA)
    mixed = mix(input_df.repartition(3), [Margin("source")], "words", fraction=0.5)
    assert mixed.select("document.*").columns == input_df.columns
    decisions = (
        mixed.where("probability = 0.5").select("document.doc_id", "selected").collect()
    )
    assert (len(decisions), len(set(decisions))) == (102, 52)
    assert {selected for _, selected in decisions} == {True, False}


def test_empty_input_returns_no_rows(spark):
    assert (
        mix(make_df(spark, [], SCHEMA), [Margin("source")], "words", 0.5).collect()
        == []
    )


def test_topic_uses_first_whole_word_keyword_match(spark):
    texts = [None, "supermarket", "filler " * 50_000 + "The PRICE of a server"]
    topics = make_documents_df(spark, enumerate(texts)).withColumn(
        "topic", keyword_topic("text")
    )
    assert collect_by_key(topics, "doc_id", "topic") == {
        0: "general",
        1: "general",
        2: "business",
    }


def test_balanced_mix_smooths_sources_and_languages(spark, typical):
    result = document_mix(spark, typical).toPandas()
    expected_tokens = result.n_tokens * result.probability
    assert expected_tokens.sum() == pytest.approx(result.n_tokens.sum() / 2, 1e-3)
    for column, exponent in (("source", 0.5), ("lang", 0.7), ("topic", 0.95)):
        weights = result.groupby(column).n_tokens.sum() ** exponent
        actual_shares = (
            expected_tokens.groupby(result[column]).sum() / expected_tokens.sum()
        )
        np.testing.assert_allclose(actual_shares, weights / weights.sum(), rtol=1e-3)
