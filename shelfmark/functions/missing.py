"""Expressions for detecting missing values and placeholders."""

from enum import Enum

from pyspark.sql import Column
from pyspark.sql.functions import when
from pyspark.sql.types import DataType, NumericType, StringType

from shelfmark.functions import ColumnOrName, as_column

# The exact strings that the dumps use for missing values.
PLACEHOLDERS = ("N/A", "", "blank", "-1")


class Rule(Enum):
    """How a column represents missing values."""

    PLACEHOLDER = "placeholder"
    NEGATIVE = "negative"
    NULL = "null"

    @classmethod
    def for_type(cls, data_type: DataType) -> "Rule":
        if isinstance(data_type, StringType):
            return cls.PLACEHOLDER
        return cls.NEGATIVE if isinstance(data_type, NumericType) else cls.NULL


def is_missing(
    value: ColumnOrName, rule: Rule = Rule.PLACEHOLDER, null_is_missing: bool = False
) -> Column:
    """Check whether a value is missing according to ``rule``. Never returns null.

    Values are not trimmed or case-folded. Nulls in string or numeric columns count only with ``null_is_missing``.
    """
    value = as_column(value)
    if rule is Rule.NULL:
        return value.isNull()
    is_sentinel = value.isin(*PLACEHOLDERS) if rule is Rule.PLACEHOLDER else value < 0
    return (
        value.isNull() | is_sentinel
        if null_is_missing
        else value.isNotNull() & is_sentinel
    )


def is_present(text: ColumnOrName) -> Column:
    """Check that a string is neither null nor a placeholder. Never returns null."""
    return ~is_missing(text, null_is_missing=True)


def null_if_placeholder(text: ColumnOrName) -> Column:
    """Replace placeholder strings with null."""
    return when(is_present(text), as_column(text))
