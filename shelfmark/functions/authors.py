"""Expressions for semicolon-separated author lists."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, octet_length, replace, split

from shelfmark.functions import ColumnOrName, as_column
from shelfmark.functions.missing import PLACEHOLDERS
from shelfmark.functions.text import not_like_any

SEPARATOR = ";"

# LIKE patterns for author lists that are empty, truncated, unknown or comma-separated.
MALFORMED_LIST_PATTERNS = ("%blank%", "", "%...%", "%&NA%", "%,%")

# List entries that are placeholders rather than author names.
NAME_PLACEHOLDERS = (*PLACEHOLDERS, "...", "&NA")


def split_authors(authors: ColumnOrName = "author") -> Column:
    """Split an author list without trimming entries or dropping empty ones."""
    return split(authors, SEPARATOR)


def author_count(authors: ColumnOrName = "author") -> Column:
    """Count the entries in an author list. Null and empty lists count as one."""
    separator_count = octet_length(authors) - octet_length(
        replace(authors, lit(SEPARATOR))
    )
    return coalesce(separator_count, lit(0)) + 1


def is_valid_name(name: ColumnOrName) -> Column:
    """Check that an already trimmed author name is not a placeholder."""
    return ~as_column(name).isin(*NAME_PLACEHOLDERS)


def is_valid_author_list(
    authors: ColumnOrName = "author", strict: bool = True
) -> Column:
    """Check that a list matches none of ``MALFORMED_LIST_PATTERNS``. Without ``strict``, every non-null list passes."""
    return not_like_any(authors, MALFORMED_LIST_PATTERNS, strict)
