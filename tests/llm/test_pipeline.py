"""Tests that each pipeline stage is applied to the output of the previous stage."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from civitally.llm.jobs import read_table
from civitally.sources.scratch import materialize
from tests.llm.rows import generate_random_words, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def ids(rows) -> set[int]:
    return {row.doc_id for row in rows.select("doc_id").collect()}


@pytest.fixture
def added(spark, typical) -> list[tuple]:
    """Synthetic edge-case rows, including one toxic document."""
    clean = read_table(spark, typical, "labels").where("toxic = 0")
    docs = (
        read_table(spark, typical, "documents")
        .join(clean, "doc_id")
        .where("n_chars > 5000")
    )
    text = docs.orderBy("doc_id").first().text
    return [
        (2001, "You are a worthless idiot.", "en", "src1", 26),
        (2002, f"A few new words. {text}", "en", "src1", None),
        *[(2003, "Nothing else reads like this.", None, None, None)] * 2,
        (2004, None, "en", "src1", 0),
        (2005, "", "en", "src1", 0),
        (None, "No id.", "en", "src1", 6),
    ]


def test_stages_filter_mix_and_pack_in_order(spark, typical, added):
    docs = read_table(spark, typical, "documents")
    results = [
        docs.union(spark.createDataFrame(added, docs.schema)).selectExpr("*", "1 AS id")
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], typical)))
    assert all(df.dtypes == results[0].dtypes for df in results[:-1])

    _, non_toxic, deduped, sampled, packed = map(ids, results)
    labels = read_table(spark, typical, "labels")
    assert ids(labels.where("toxic = 0")) | {2002, 2003, 2004, 2005, None} <= non_toxic
    assert (
        2001 not in non_toxic and len(ids(labels.where("toxic = 1")) - non_toxic) >= 35
    )
    assert deduped < non_toxic and deduped - ids(docs) == {2003, 2004, None}
    assert results[2].count() == results[2].select("text").distinct().count()
    assert sampled < deduped and len(sampled) == pytest.approx(len(deduped) / 2, 0.15)
    assert packed == sampled


def test_each_stage_handles_uncleaned_edge_case_rows(spark, tmp_path):
    long_text = " ".join(generate_random_words(Random(0), 50_000))
    # The toxic text is synthetic test data.
    toxic_row = (1, f"{long_text}. You are a worthless idiot.", "en", "web", None)
    null_row = (None, None, None, None, None)
    dup = (4, "Said twice.", None, "web", 11)
    rows = [
        toxic_row,
        (2, long_text, "en", None, 0),
        (3, "", "de", "web", 0),
        dup,
        dup,
        null_row,
    ]
    docs = make_df(spark, rows, DOCUMENTS_SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, [], "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    *filtered, packed = (
        stage(spark, docs, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.dtypes == docs.dtypes for df in filtered)
    non_toxic, deduped, sampled = (
        Counter(row[:5] for row in df.collect()) for df in filtered
    )
    assert non_toxic == Counter(rows[1:])
    assert deduped == Counter([toxic_row, rows[2], dup])
    assert sampled <= Counter(rows) and sampled[dup] in (0, 2)
    token_counts = dict(packed.groupBy("doc_id").sum("n_tokens").collect())
    assert token_counts == {1: 50_005, 2: 50_000, 3: 0, 4: 2, None: 0}


def test_empty_input_returns_no_sequences(spark, typical, tmp_path):
    for name in ("documents", "labels"):
        empty_df = read_table(spark, typical, name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
