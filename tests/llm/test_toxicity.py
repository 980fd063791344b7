"""Tests for clause-level toxicity scoring and grammar training. All abusive text is synthetic."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from civitally.llm.jobs import (
    is_held_out,
    read_table,
    toxicity_scores,
    train_toxicity_grammar,
)
from civitally.llm.toxicity.grammar import (
    THRESHOLD,
    Grammar,
    Matcher,
    drop_toxic,
    score_toxicity,
)
from civitally.llm.toxicity.learning import fit_grammar
from tests.llm.rows import make_documents_df, generate_random_words, plan, make_df

STEM_MATCHER = Matcher(Grammar(stems={"zorv": 5.0, "fool": 2.0, "κακος": 3.0}))
FRAGMENTS = [
    *"   .,\n'’_İs7",
    "you",
    "IDIOT",
    "Fool",
    "kill",
    "zorv",
    "ΚΑΚΟΣ",
    "Töten",
    "not",
]


def score(text: str, grammar: Grammar = Grammar()) -> float:
    return Matcher(grammar).judge(text)[0]


@pytest.mark.parametrize(
    ("abusive", "harmless"),
    [
        ("You are an idiot.", "You are not an idiot."),
        ("You’re such trash", "You should take out the trash"),
        ("You are an idiot.", 'The note read "you are an idiot".'),
        ("She said no. You are an idiot.", "She said you are an idiot."),
        ("I will hurt you!", "I will never hurt you!"),
        ("Kill yourself", "Kill the process, you know how."),
        ("We are going to hurt you", "The fall could hurt you"),
        ("No, you stupid fool", "Thank you. Stupid weather."),
        ("Du bist ein Trottel", "Du bist kein Trottel"),
    ],
)
def test_score_depends_on_clause_context(abusive, harmless):
    assert score(abusive) >= THRESHOLD > score(harmless)


@settings(max_examples=2_000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join))
def test_prefilter_does_not_drop_clauses(text):
    assert list(STEM_MATCHER.clauses(text)) == list(STEM_MATCHER.transduce(text))


def test_grammar_without_words_matches_nothing():
    assert list(Matcher(Grammar(words={})).clauses("You idiot")) == []


def test_scores_full_text_of_each_row_without_shuffle(spark):
    long_text = "Fine weather today. " * 50_000 + "Go away, you idiot"
    docs = make_documents_df(
        spark, [(1, None), (2, ""), (2, ""), (None, "Hello"), (3, long_text)]
    )
    [clause] = (
        docs.where("doc_id = 3").select(score_toxicity("text")["clauses"]).first()[0]
    )
    assert (long_text[clause.start : clause.end], clause.cues) == (
        "you idiot",
        ["aimed", "insult"],
    )

    filtered = drop_toxic(docs)
    assert filtered.columns == docs.columns and "Exchange" not in plan(filtered)
    assert [row.doc_id for row in filtered.collect()] == [1, 2, 2, None]
    assert drop_toxic(make_documents_df(spark, [])).collect() == []


def test_learns_new_insults_without_overfitting_to_near_duplicates(spark):
    rng = Random(0)
    vocabulary = generate_random_words(rng, 300)
    rare_words = generate_random_words(rng, 30)

    def make_text(*extra: str) -> str:
        return " ".join(
            rng.sample([*rng.choices(vocabulary, k=30), *extra], 30 + len(extra))
        )

    clean = (
        [make_text() for _ in range(200)]
        + [make_text("clown") for _ in range(10)]
        + [None]
    )
    toxic = [make_text(f"zorvax{suffix}") for suffix in "aeiou" * 4]
    toxic += [
        " ".join([*rare_words, "zorvaxa", "zorvaxe", word]) for word in vocabulary[:20]
    ]
    labels = [
        (doc_id, int(doc_id >= len(clean))) for doc_id in range(len(clean + toxic))
    ]
    labels += [labels[-1], (None, 1), (0, None), (1, 7), (9_999, 1)]
    grammar = fit_grammar(
        make_documents_df(spark, enumerate(clean + toxic)),
        make_df(spark, labels, "doc_id long, toxic int"),
    )
    assert score(make_text("zorvaxy"), grammar) >= THRESHOLD
    assert (
        max(
            score(text, grammar)
            for text in [" ".join(rare_words), make_text("clown"), ""]
        )
        < 0.1
    )


def test_fit_without_labels_returns_seed_grammar(spark):
    empty_labels = make_df(spark, [], "doc_id long, toxic int")
    assert fit_grammar(make_documents_df(spark, []), empty_labels) == Grammar()


def test_held_out_recall_and_precision_meet_thresholds(spark, large):
    scores = toxicity_scores(spark, large).toPandas()
    assert len(scores) == 10_000 and scores.score.between(0, 1).all()
    held_out = scores[scores.held_out].merge(
        read_table(spark, large, "labels").toPandas()
    )
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.85
    assert held_out.toxic[held_out.predicted == 1].mean() >= 0.95


def test_held_out_labels_do_not_leak_into_training(spark, typical, tmp_path):
    flipped = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels = read_table(spark, typical, "labels").withColumn("toxic", flipped)
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = read_table(spark, typical, "documents")
    assert train_toxicity_grammar(docs, tmp_path) == train_toxicity_grammar(
        docs, typical
    )
