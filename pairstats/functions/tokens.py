"""Column expressions for tokenizing lines and building n-grams from token arrays.

Whitespace here means ASCII whitespace (codes 9-13 and 32). Non-breaking and full-width spaces are
treated as ordinary characters, and no case folding or normalization is applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrays_zip,
    coalesce,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    size,
    split,
    substring_index,
    transform,
    trim,
)


def field(line: Column | str, separator: str, position: int) -> Column:
    """Extract the field at 1-based ``position``. The line must have at least that many fields."""
    return substring_index(substring_index(line, separator, position), separator, -1)


def entry_parent(line: Column | str) -> Column:
    """Extract the text before the first whitespace; empty if the line starts with whitespace."""
    return regexp_extract(line, r"^\S*", 0)


def entry_children(line: Column | str) -> Column:
    """Extract the tokens that follow the parent, in order."""
    return regexp_extract_all(line, lit(r"\s(\S+)"), 1)


def text_tokens(text: Column | str) -> Column:
    """Split text into tokens on whitespace. Null text yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(r"\S+"), 0)


def is_token(text: Column | str) -> Column:
    """Return whether ``text`` is a single token: non-empty, with no whitespace. Never null."""
    return coalesce(regexp_like(text, lit(r"\A\S+\z")), lit(False))


def parse_name_list(text: Column | str) -> Column:
    """Parse a comma-separated list into distinct, trimmed, non-empty names."""
    names = transform(split(text, ","), lambda name: trim(name))
    return array_distinct(array_remove(names, ""))


def zip_with_offsets(items: Column | str, *offsets: Column | int) -> Column:
    """Zip each element of ``items`` with the elements ``offsets`` positions after it, as structs.

    Offsets must be ascending. Positions where the last offset is out of bounds are dropped, so
    ``zip_with_offsets(items, 1)`` yields bigrams and ``zip_with_offsets(items, 1, 2)`` trigrams.
    """
    length = greatest(size(items) - offsets[-1], lit(0))
    return arrays_zip(*(F.slice(items, offset + 1, length) for offset in (0, *offsets)))
