"""Column expressions for publication records. Each takes columns or column names and returns a column."""

from pyspark.sql import Column
from pyspark.sql.functions import array, col, concat, explode, expr, sha2, unhex

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def prevent_inlining(value: Column) -> Column:
    """Wrap ``value`` in a generator expression so that Spark doesn't inline it at every reference."""
    return explode(array(value))


def row_digest(*columns: str) -> Column:
    """Return a 32-byte SHA-256 hash of the columns. Values are length-prefixed; nulls use an unprefixed marker."""
    parts = [
        expr(f"coalesce(concat(octet_length(string(`{name}`)), ':', `{name}`), '-')")
        for name in columns
    ]
    return unhex(sha2(concat(*parts), 256))
