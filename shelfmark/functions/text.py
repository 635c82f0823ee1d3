"""General text expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collate,
    create_map,
    lit,
    lower,
    regexp_replace,
    try_element_at,
)

from shelfmark.functions import ColumnOrName, as_column


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase text using the Unicode root collation, since Spark's plain ``lower`` depends on the JVM locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def upper_case(text: ColumnOrName) -> Column:
    """Uppercase text using Unicode rules, independent of the JVM locale."""
    return collate(F.upper(collate(text, "UNICODE")), "UTF8_BINARY").cast("string")


def strip_white_space(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. ``trim`` would only remove spaces."""
    return regexp_replace(text, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")


def like_any(
    text: ColumnOrName, patterns: Iterable[str], upper: bool = False
) -> Column:
    """Check whether the text matches any SQL ``LIKE`` pattern. With ``upper``, the text is uppercased first."""
    text = upper_case(text) if upper else as_column(text)
    return any_of(text.like(pattern) for pattern in patterns)


def not_like_any(
    text: ColumnOrName, patterns: Iterable[str], strict: bool = False
) -> Column:
    """Apply SQL ``NOT LIKE ANY``: true if at least one pattern doesn't match. With ``strict``, none may match."""
    if strict:
        return ~like_any(text, patterns)
    return any_of(~as_column(text).like(pattern) for pattern in patterns)


def recode(text: ColumnOrName, aliases: Mapping[str, str]) -> Column:
    """Map exact matches to their canonical spelling. Aliases are not resolved transitively."""
    if not aliases:
        return as_column(text)
    mapping = create_map(*(lit(name) for pair in aliases.items() for name in pair))
    return coalesce(try_element_at(mapping, as_column(text)), text)
