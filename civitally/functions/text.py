"""Matching, normalization and parsing of manually entered text. "Space" means U+0020 only."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from civitally.functions import ColumnOrName


def contains_any(text: ColumnOrName, keywords: Iterable[str]) -> Column:
    """Return whether the text contains any keyword, ignoring case; null for null text."""
    lowered = F.lower(text)
    return reduce(
        operator.or_,
        (lowered.contains(word.lower()) for word in keywords),
        F.lit(False),
    )


def equals_ignore_case_and_padding(text: ColumnOrName, expected: str) -> Column:
    """Compare strings ignoring case and trailing spaces, as the source database does."""
    return F.lower(F.rtrim(text)) == expected.rstrip(" ").lower()


def normalize_text(text: ColumnOrName) -> Column:
    """Trim and lowercase the text, returning null if the result is empty."""
    return F.when(F.trim(text) != "", F.lower(F.trim(text)))


def tidy_address(text: ColumnOrName) -> Column:
    """Apply ``normalize_text`` and collapse repeated spaces. Accents are preserved."""
    return F.regexp_replace(normalize_text(text), " {2,}", " ")


def words(text: ColumnOrName) -> Column:
    """Tokenize the text into lowercase runs of letters, preserving their order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}]+"), 0)


def is_blank(cell: ColumnOrName) -> Column:
    """Return whether a cell in published data is missing: null, empty or ``NA``."""
    return F.isnull(cell) | F.trim(cell).isin("", "NA")


def parse_whole_number(cell: ColumnOrName) -> Column:
    """Parse a 1-9 digit integer with optional minus sign and space padding; null if invalid."""
    return F.regexp_extract(cell, r"\A *(-?[0-9]{1,9}) *\z", 1).try_cast("int")


def parse_leading_date(cell: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` date at the start of the cell; null if missing or invalid."""
    return F.regexp_extract(cell, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", 0).try_cast(
        "date"
    )
