"""Licence detection by a hash join on normalized text, using only built-in Spark functions.

Two texts are the same licence if they differ only in case, whitespace, punctuation, copyright
lines and spelling variants. Matching is otherwise exact: one changed word prevents a match.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.llm.blocks import broadcast_join_if_small
from civitally.llm.columns import text_or_empty
from civitally.llm.licences.catalogue import known_texts
from civitally.llm.licences.digests import LONG_LICENCE_DIGESTS

# Matches a lower-cased copyright line and an optional "all rights reserved" line after it.
_COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n©(]*+"
    r"(?:copyright[ :]*+(?:\(c\)|©|[0-9]{4}|[<\[{](?:year|yyyy))|©|\(c\) *+[0-9]{4}).*+"
    r"(?:\r?\n[^\p{L}\p{N}\n]*+all rights reserved[^\p{L}\p{N}\r\n]*+$)?"
)
# Maps spelling variants found in licence texts to their canonical form.
_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analys": "analyz",
    "artefact": "artifact",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "labour": "labor",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}


def scan_licences(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    catalogue: DataFrame | None = None,
) -> DataFrame:
    """Match each document's full text, paragraphs and lines against a licence catalogue by digest.

    ``catalogue`` has ``licence`` and ``digest`` columns and defaults to ``built_in_catalogue``.
    Returns ``id``, the SHA-256 ``digest`` of the normalized text, the sorted ``licences`` found,
    and ``is_licence_text``, which is true if the full text is a licence. In that case, sample
    notices quoted in the text are not reported as additional licences.

    The output has one row per distinct id and normalized text; null ids are kept. Null text is
    treated as empty, and text without letters or digits matches nothing. Texts are never
    truncated, empty input returns no rows, and other columns are ignored.
    """
    if catalogue is None:
        catalogue = built_in_catalogue(documents.sparkSession)
    licence_lookup = catalogue.select("licence", F.col("digest").alias("unit"))

    lines = documents.select(id_column, _canonical_lines(F.col(text_column))).toDF(
        "id", "lines"
    )
    paragraphs = F.split(
        _remove_line_breaks(F.replace("lines", F.lit("\n\n"), F.lit(" "))), " "
    )
    parts = F.array_union(paragraphs, F.split("lines", "\n"))
    normalized = lines.select(
        "id", _remove_line_breaks(F.col("lines")).alias("whole"), parts.alias("parts")
    )
    # Prepend a null as a placeholder for the full text.
    parts = F.concat(F.array(F.lit(None)), F.array_remove("parts", F.col("whole")))
    units = normalized.withColumn("digest", F.sha2("whole", 256)).select(
        "id", "digest", F.explode_outer(parts).alias("part")
    )
    units = units.select(
        "id", "digest", F.coalesce(F.sha2("part", 256), "digest").alias("unit")
    )
    all_matches = F.sort_array(F.collect_set("licence"))
    full_matches = F.sort_array(
        F.collect_set(F.when(F.expr("unit = digest"), F.col("licence")))
    )
    return (
        broadcast_join_if_small(units, licence_lookup.distinct(), "unit", "left")
        .where("licence IS NOT NULL OR unit = digest")
        .groupBy("id", "digest")
        .agg(
            F.when(F.size(full_matches) > 0, full_matches)
            .otherwise(all_matches)
            .alias("licences"),
            (F.size(full_matches) > 0).alias("is_licence_text"),
        )
    )


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Return a catalogue of common licence texts and standard notices. Extend it with a union."""
    digests = (
        (licence, digest)
        for licence, variants in LONG_LICENCE_DIGESTS.items()
        for digest in variants
    )
    texts = _licence_pairs_to_df(spark, known_texts(), "text")
    return build_catalogue(texts).union(_licence_pairs_to_df(spark, digests, "digest"))


def read_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalogue from a folder with one text file per licence, such as ``MPL-2.0.txt``."""
    licence = F.regexp_replace("_metadata.file_name", r"\.txt$", "").alias("licence")
    files = spark.read.text(folder, wholetext=True)
    return build_catalogue(files.select(licence, F.col("value").alias("text")))


def build_catalogue(texts: DataFrame) -> DataFrame:
    """Return each ``licence`` with the ``digest`` of its normalized ``text``, if non-empty."""
    normalized = texts.select(
        "licence", _remove_line_breaks(_canonical_lines(F.col("text"))).alias("text")
    )
    return normalized.where("text != ''").select(
        "licence", F.sha2("text", 256).alias("digest")
    )


def _licence_pairs_to_df(
    spark: SparkSession, pairs: Iterable[tuple[str, str]], value_column: str
) -> DataFrame:
    serialized = "\f".join(map("\t".join, pairs))
    entries = spark.range(1).select(
        F.explode(F.split(F.lit(serialized), "\f")).alias("entry")
    )
    fields = F.split("entry", "\t")
    return entries.select(fields[0].alias("licence"), fields[1].alias(value_column))


def _canonical_lines(text: Column) -> Column:
    """Normalize text, keeping only letters, digits, newlines and the plus sign in "version 2+"."""
    text = F.regexp_replace(F.lower(text_or_empty(text)), _COPYRIGHT_LINE, "")
    for spelling, canonical in _SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(canonical))
    return F.regexp_replace(text, r"[^\p{L}\p{N}\n](?<![0-9]\+)", "")


def _remove_line_breaks(lines: Column) -> Column:
    return F.replace(lines, F.lit("\n"), F.lit(""))
