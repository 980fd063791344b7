"""Unsupervised extraction of complaint themes from case descriptions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civitally.functions.periods import quarter_label
from civitally.operators.joins import lookup_join, union_all
from civitally.plans import selections
from civitally.rules import Rules
from civitally.sources.records import Records, Source
from civitally.sources.scratch import materialize

_CLAUSE_PATTERN = r"[\p{L}\p{M}][\p{L}\p{M} '’-]*"
_INITIAL_CONTEXT_WINDOW = 8
# Minimum KL divergence, in nats per mention, for a theme to count as division-specific.
_MIN_KL_DIVERGENCE = 0.05


def complaint_topics(
    spark: SparkSession, source: Source, rules: Rules = Rules(), least_cases: int = 5
) -> DataFrame:
    """Find all recurring themes and the share of cases mentioning each, by quarter and district.

    A theme is a collocation of any length, such as "graffiti" or "roof partly fallen in", that
    occurs outside a longer theme in at least ``least_cases`` cases. A case can mention zero or more
    themes. A theme has no row for a quarter and district in which it is never mentioned.

    ``kind`` classifies the themes without filtering them. A ``specific`` theme is concentrated in
    certain divisions. An evenly distributed theme is ``stock wording`` (e.g. "asks for a call
    back") if it mostly co-occurs with a specific theme, and ``general`` otherwise.
    """
    records = Records(spark, source)
    cases = selections.exclude_test_records(
        selections.filter_not_deleted(records.cases), rules.test_pattern
    )
    all_clauses = F.regexp_extract_all(
        F.lower("description"), F.lit(_CLAUSE_PATTERN), 0
    )
    cases = cases.withColumn("clauses", F.array_distinct(all_clauses))
    # Clauses repeat heavily across cases, so deduplicate them and search each only once.
    clauses = materialize(
        cases.select(F.explode("clauses").alias("text"))
        .groupBy("text")
        .count()
        .selectExpr("md5(text) AS clause", "split(trim(text), ' +') AS words", "count")
    )
    cases = cases.selectExpr(
        "case_id",
        "division_id",
        "filed_at",
        "transform(clauses, text -> md5(text)) AS clauses",
    )
    cases = materialize(
        selections.with_district(cases, records).select(
            "case_id",
            F.struct("division_id").alias("division"),
            F.struct(
                quarter_label("filed_at").alias("yearqtr"), "council_district"
            ).alias("place"),
            "clauses",
        )
    )
    clause_themes = _extract_themes(clauses, _find_collocations(clauses, least_cases))
    mentions = materialize(
        lookup_join(
            cases.withColumn("clause", F.explode("clauses")), clause_themes, "clause"
        )
        .select("case_id", "division", "place", "theme")
        .distinct()
    )
    shares = mentions.groupBy("theme", "place").agg(F.count("*").alias("cases"))
    shares = lookup_join(
        shares, cases.groupBy("place").agg(F.count("*").alias("all_cases")), "place"
    )
    return (
        lookup_join(shares, _classify_themes(mentions, cases, least_cases), "theme")
        .select("theme", "kind", "theme_cases", "place.*", "cases", "all_cases")
        .withColumn("share", F.expr("cases / all_cases"))
    )


def _find_collocations(clauses: DataFrame, min_occurrences: int) -> DataFrame:
    """For each ``word``, find the span of neighbours each seen in over half of its occurrences.

    Returns the span's ``first`` offset from the word, its ``length`` and the ``phrase`` hash.
    Words whose span reaches the edge of the context window are retried with the window doubled.
    """
    occurrences = clauses.select(
        "words", "count", F.posexplode("words").alias("position", "word")
    )
    context_window = _INITIAL_CONTEXT_WINDOW
    resolved = []
    pending = None
    while True:
        offsets = f"sequence(-least(position, {context_window}), least(size(words) - 1 - position, {context_window}))"
        neighbours = occurrences.selectExpr(
            "*", f"explode({offsets}) AS step"
        ).selectExpr("word", "step", "words[position + step] AS neighbour", "count")
        cooccurrences = neighbours.groupBy("word", "step", "neighbour").agg(
            F.sum("count").alias("votes")
        )
        cooccurrences = cooccurrences.where(F.col("votes") >= min_occurrences)
        if pending is not None:
            cooccurrences = lookup_join(cooccurrences, pending, "word", "left_semi")
        runs = materialize(_majority_runs(materialize(cooccurrences)))
        at_window_edge = (
            F.greatest(-F.col("first"), F.expr("first + length - 1")) == context_window
        )
        resolved.append(runs.where(~at_window_edge))
        pending = runs.where(at_window_edge).select("word")
        context_window = 2 * context_window
        if pending.isEmpty():
            return union_all(resolved)


def _majority_runs(cooccurrences: DataFrame) -> DataFrame:
    word_counts = cooccurrences.where("step = 0").selectExpr("word", "votes AS uses")
    run_id = F.col("step") - F.row_number().over(
        Window.partitionBy("word").orderBy("step")
    )
    ordered_words = F.sort_array(F.collect_list(F.struct("step", "neighbour")))[
        "neighbour"
    ]
    return (
        lookup_join(cooccurrences, word_counts, "word")
        .where("2 * votes > uses")
        .withColumn("run", run_id)
        .groupBy("word", "run")
        .agg(
            F.min("step").alias("first"),
            F.count("*").cast("int").alias("length"),
            F.md5(F.array_join(ordered_words, " ")).alias("phrase"),
        )
        .where("first <= 0 AND first + length > 0")
        .drop("run")
    )


def _extract_themes(clauses: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return each clause's collocations as ``theme``, excluding those nested in a longer one."""
    words = clauses.select("clause", F.posexplode("words").alias("position", "word"))
    spans = lookup_join(words, phrases, "word").selectExpr(
        "clause", "position + first + 1 AS start", "length", "phrase"
    )
    clause_window = Window.partitionBy("clause").orderBy("start", F.desc("length"))
    max_previous_end = F.expr("max(start + length)").over(
        clause_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.where("start > 0")
        .join(clauses, "clause")
        .withColumn("theme", F.array_join(F.slice("words", "start", "length"), " "))
        .where("md5(theme) = phrase")
        .withColumn("covered_to", max_previous_end)
        .where("covered_to IS NULL OR start + length > covered_to")
        .select("clause", "theme")
    )


def _classify_themes(
    mentions: DataFrame, cases: DataFrame, least_cases: int
) -> DataFrame:
    """Return the recurring themes with their ``kind`` and ``theme_cases`` count.

    Specificity is the Kullback-Leibler divergence of a theme's division distribution from that of
    all cases, corrected for small-sample bias.
    """
    baseline_share = F.col("count") / cases.select(F.count("*")).scalar()
    divisions = (
        cases.groupBy("division")
        .count()
        .select("division", baseline_share.alias("usual"))
    )
    kl_divergence = F.expr(
        "(sum(count * ln(count / usual)) - (count(*) - 1) / 2) / sum(count) - ln(sum(count))"
    )
    themes = materialize(
        lookup_join(
            mentions.groupBy("theme", "division").count(), divisions, "division"
        )
        .groupBy("theme")
        .agg(
            F.sum("count").alias("uses"),
            (kl_divergence >= _MIN_KL_DIVERGENCE).alias("is_specific"),
        )
        .where(F.col("uses") >= least_cases)
    )
    kind_sql = """CASE WHEN is_specific THEN 'specific'
                   WHEN 2 * count_if(beside_specific) > count(*) THEN 'stock wording'
                   ELSE 'general' END AS kind"""
    return (
        lookup_join(mentions, themes, "theme")
        .withColumn(
            "beside_specific", F.max("is_specific").over(Window.partitionBy("case_id"))
        )
        .groupBy("theme", "is_specific")
        .agg(F.expr(kind_sql), F.count("*").alias("theme_cases"))
    )
