"""Route complaints to divisions by classifying their text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.periods import start_of_day
from civitally.functions.text import words
from civitally.models.training import holdout_start
from civitally.operators.joins import lookup_join
from civitally.plans import selections
from civitally.rules import Rules
from civitally.sources.records import Records, Source
from civitally.sources.scratch import materialize

_SMOOTHING = 0.5


def complaint_routing(
    spark: SparkSession, source: Source, rules: Rules = Rules()
) -> DataFrame:
    """Predict a division for recent or unassigned cases using naive Bayes on the description.

    Complaints tend to state the main issue first, so words before the first comma are added as
    extra features. The model is a table of word counts by division, so it retains every word and
    division seen in training. Ties are broken by the lowest division id.
    """
    cases = selections.exclude_test_records(
        selections.filter_not_deleted(Records(spark, source).cases), rules.test_pattern
    )
    leading_terms = F.transform(
        words(F.substring_index("description", ",", 1)),
        lambda word: F.concat(F.lit("^"), word),
    )
    # Add a "^" sentinel token to every description so each case is scored for every division.
    terms = F.concat(F.array(F.lit("^")), words("description"), leading_terms)
    is_training = (
        F.col("filed_at") < start_of_day(holdout_start(rules))
    ) & F.isnotnull("division_id")
    examples = materialize(
        cases.where("filed_at IS NOT NULL").select(
            "case_id",
            "division_id",
            F.array_distinct(terms).alias("traits"),
            is_training.alias("is_training"),
        )
    )

    scoring_df = examples.where("NOT is_training")
    predictions = _predict_divisions(examples.where("is_training"), scoring_df)
    return scoring_df.select("case_id", "division_id").join(
        predictions, "case_id", "left"
    )


def _predict_divisions(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Score by joining only observed (word, division) pairs; unseen pairs add a smoothing term."""
    word = F.explode("traits").alias("word")
    pairs = training_df.select("division_id", word)
    word_counts = materialize(pairs.groupBy("word", "division_id").count())
    total_pseudo_count = (
        _SMOOTHING * word_counts.select(F.count_distinct("word")).scalar()
    )
    division_stats = (
        word_counts.groupBy("division_id")
        .agg(F.max("count").alias("cases"), F.sum("count").alias("words"))
        .withColumn("unseen", F.log(_SMOOTHING / (F.col("words") + total_pseudo_count)))
    )
    # Cast to decimal so the sum is deterministic regardless of row order.
    gain = F.log1p(F.col("count") / _SMOOTHING).cast("decimal(8, 6)").alias("gain")
    case_words = scoring_df.select("case_id", word)
    in_vocabulary = lookup_join(
        case_words, word_counts.select("word").distinct(), "word", "left_semi"
    )
    gains = (
        lookup_join(case_words, word_counts.select("word", "division_id", gain), "word")
        .groupBy("case_id", "division_id")
        .agg(F.sum("gain").alias("gain"))
    )
    argmax_expr = "max_by(division_id, struct(ln(cases) + count * unseen + gain, -bigint(division_id)))"
    return (
        lookup_join(gains, division_stats, "division_id")
        .join(in_vocabulary.groupBy("case_id").count(), "case_id")
        .groupBy("case_id")
        .agg(F.expr(argmax_expr).alias("predicted_division"))
    )
