"""Mixing a corpus to target shares by iterative proportional fitting, with built-in functions only.

Documents are counted into cells, one for each combination of source, language, topic or whatever
else has a target. The cells' weights are raked to each margin in turn until they settle, and every
document is then drawn with its cell's probability.
"""

import re
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitally.functions import ColumnOrName
from civitally.llm.blocks import broadcast_join_if_small
from civitally.llm.columns import as_column, text_or_empty
from civitally.operators.joins import lookup_join
from civitally.sources.scratch import materialize

# Words that point to a broad topic, for corpora that come without one.
TOPIC_WORDS = {
    "law": ["license", "licensed", "copyright", "rights", "court", "contract"],
    "computing": ["http", "https", "api", "token", "password", "software", "server"],
    "science": ["theorem", "experiment", "hypothesis", "molecule", "species"],
    "business": ["market", "price", "revenue", "customer", "invoice"],
}

_HASH_RANGE = 1 << 53
# A margin that asks for more than there is would drive its weights up without end.
_MAX_WEIGHT = 1e100
# Below this part of the mean probability, a cell that the margins squeeze out counts as gone.
_FADED = 0.01


@dataclass(frozen=True)
class Margin:
    """The target shares of tokens among the values of a column; null counts as the empty value.

    A value's share is proportional to its entry in ``weights``, or else to ``default``, times its
    tokens to the power ``exponent``. With the exponent 0 the weights are the shares; with 1 they
    scale the natural shares; in between, small values gain on large ones.
    """

    column: ColumnOrName
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0
    exponent: float = 0.0


@dataclass(frozen=True)
class RakingConfig:
    """When raking stops: once a sweep moves no probability by more than ``tolerance`` of itself.

    It stops after ``max_sweeps`` in any case, and warns if a share is then more than ``max_miss``
    from its target. Up to ``cells_per_task`` cells are raked without shuffles, and more of them by
    aggregates and joins; the arithmetic is the same.
    """

    tolerance: float = 1e-4
    max_sweeps: int = 200
    max_miss: float = 0.01
    cells_per_task: int = 100_000


def mix(
    documents: DataFrame,
    margins: Sequence[Margin],
    tokens: ColumnOrName,
    fraction: float,
    id_column: str = "doc_id",
    *,
    seed: int = 0,
    raking: RakingConfig = RakingConfig(),
) -> DataFrame:
    """Draw about ``fraction`` of all tokens so that every margin gets its target shares.

    Returns every input row as the struct ``document``, with its ``cell`` (its value for each
    margin), its ``probability`` and whether it is ``selected``. No document is drawn twice, so a
    value that is asked for more tokens than it has is taken whole, and the others make up the rest.
    Of margins that contradict each other, the later one wins. Either miss gives a warning.

    The draw depends only on the id and the seed: it is the same after a retry, and rows with the
    same id or without one share their luck. Null and negative token counts count as 0, and no
    documents give no rows.
    """
    if not 0 <= fraction <= 1:
        raise ValueError("the fraction must lie between 0 and 1")
    cell = F.array(*(text_or_empty(margin.column) for margin in margins))
    luck = F.pmod(F.xxhash64(F.lit(seed), id_column), F.lit(_HASH_RANGE)) / _HASH_RANGE
    sizes = documents.select(cell, F.greatest(as_column(tokens), F.lit(0))).toDF(
        "cell", "tokens"
    )
    cells = sizes.groupBy("cell").agg(F.sum("tokens").cast("double").alias("tokens"))
    fitted = calibrate(cells, margins, fraction, raking)

    rows = documents.select(F.struct("*"), cell, luck).toDF("document", "cell", "luck")
    key = F.to_json("cell").alias("key")
    joined = broadcast_join_if_small(
        rows.select("*", key), fitted.select(key, "probability"), "key", "left"
    )
    selected = F.col("luck") < F.coalesce("probability", F.lit(0.0))
    return joined.select("document", "cell", "probability", selected.alias("selected"))


def calibrate(
    cells: DataFrame,
    margins: Sequence[Margin],
    fraction: float,
    raking: RakingConfig = RakingConfig(),
) -> DataFrame:
    """Give each row of ``cell`` and ``tokens`` the ``probability`` that meets the margins.

    It is a product of one factor for each margin, or 1 if that is less.
    """
    values = [f"value_{number}" for number in range(len(margins))]
    cells = materialize(
        cells.withColumns(
            {value: F.col("cell")[number] for number, value in enumerate(values)}
        )
        .withColumn("corpus", F.lit(""))
        .withColumn("weight", F.lit(float(fraction)))
    )
    few = cells.count() <= raking.cells_per_task

    def reopened(rows: DataFrame) -> DataFrame:
        return rows.coalesce(1) if few else rows

    def with_sum(rows: DataFrame, name: str, term: Column, key: str) -> DataFrame:
        if few:
            return rows.withColumn(name, F.sum(term).over(Window.partitionBy(key)))
        rows = materialize(rows)
        return lookup_join(
            rows.drop(name), rows.groupBy(key).agg(F.sum(term).alias(name)), key
        )

    cells = with_sum(
        reopened(cells), "target_corpus", F.col("tokens") * fraction, "corpus"
    )
    for value, margin in zip(values, margins):
        cells = with_sum(cells, "available", F.col("tokens"), value)
        claim = _margin_weight(margin, F.col(value)) * F.pow(
            "available", margin.exponent
        )
        # Each cell adds its part of its value's claim, so that every value counts once.
        cells = with_sum(
            cells, "claims", claim * F.try_divide("tokens", "available"), "corpus"
        )
        target = F.col("target_corpus") * F.try_divide(claim, F.col("claims"))
        cells = cells.withColumn(f"target_{value}", F.coalesce(target, F.lit(0.0)))

    weight = F.col("weight")
    probability = F.least(weight, F.lit(1.0))
    drawn = F.col("tokens") * probability

    def scaled(rows: DataFrame, factor: Column) -> DataFrame:
        new_weight = F.coalesce(weight * factor, weight)
        return rows.withColumn("weight", F.least(new_weight, F.lit(_MAX_WEIGHT)))

    def sweep(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("before", probability)
        for value in values:
            rows = with_sum(rows, "drawn", drawn, value)
            rows = scaled(rows, F.try_divide(f"target_{value}", "drawn"))
        # What the cells that are taken whole cannot give is shared out among the others.
        rows = with_sum(rows, "drawn", drawn, "corpus")
        rows = with_sum(rows, "free", F.when(weight < 1, drawn), "corpus")
        return scaled(
            rows, F.expr("greatest(1, 1 + try_divide(target_corpus - drawn, free))")
        )

    allowed = raking.tolerance * F.greatest(probability, F.lit(_FADED * fraction))
    sweeps_at_once = 5 if few else 1
    for _ in range(0, raking.max_sweeps, sweeps_at_once):
        for _ in range(sweeps_at_once):
            cells = sweep(cells)
        cells = reopened(materialize(cells))
        if cells.where(F.abs(probability - F.col("before")) > allowed).isEmpty():
            break

    reached = cells.where("tokens > 0").withColumn("miss", F.lit(0.0))
    for value in values:
        off = F.abs(
            F.try_divide(
                F.col("drawn") - F.col(f"target_{value}"), F.col("target_corpus")
            )
        )
        reached = with_sum(reached, "drawn", drawn, value)
        reached = reached.withColumn("miss", F.greatest("miss", off))
    if (miss := reached.agg(F.max("miss")).first()[0] or 0) > raking.max_miss:
        warnings.warn(
            f"the margins are not met: a share is off by {miss:.3f}", stacklevel=2
        )
    return cells.select("cell", "tokens", probability.alias("probability"))


def keyword_topic(
    text: ColumnOrName, topics: Mapping[str, Sequence[str]] = TOPIC_WORDS
) -> Column:
    """The topic of the first of these lower-case words that the text holds, or else ``general``."""
    topic_of = {word: topic for topic, words in topics.items() for word in words}
    # Looking at the first letter spares trying every word at most places.
    initials = re.escape("".join(sorted({word[0] for word in topic_of})))
    pattern = rf"(?i)(?=[{initials}])\b({'|'.join(map(re.escape, topic_of))})\b"
    first = F.lower(F.regexp_extract(text_or_empty(text), pattern, 1))
    return F.coalesce(_look_up(topic_of, first), F.lit("general"))


def _margin_weight(margin: Margin, value: Column) -> Column:
    if min([margin.default, *margin.weights.values()]) < 0:
        raise ValueError("a weight cannot be negative")
    weights = {"": float(margin.default)} | {
        str(k): float(v) for k, v in margin.weights.items()
    }
    return F.coalesce(_look_up(weights, value), F.lit(float(margin.default)))


def _look_up(entries: Mapping, key: Column) -> Column:
    table = F.map_from_arrays(F.lit(list(entries)), F.lit(list(entries.values())))
    return F.try_element_at(table, key)
