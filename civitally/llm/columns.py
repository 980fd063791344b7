"""Column expressions shared by several operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from civitally.functions import ColumnOrName


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning expressions unchanged."""
    return F.col(col) if isinstance(col, str) else col


def text_or_empty(text: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(as_column(text).cast("string")), F.lit(""))


def word_count(text: ColumnOrName) -> Column:
    """Count whitespace-delimited words, returning 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(r"\S+")).cast("bigint")


def fingerprint(*cols: ColumnOrName) -> Column:
    """Return a 128-bit hash, wide enough to use as a surrogate key for non-null values."""
    return F.concat_ws(":", *(F.hex(F.xxhash64(F.lit(seed), *cols)) for seed in (1, 2)))
