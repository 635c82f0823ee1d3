"""Ratio and percentage expressions. All return null when the denominator is zero."""

from collections.abc import Sequence

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, try_divide

from shelfmark.functions import ColumnOrName, as_column


def ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int | None = None
) -> Column:
    """Divide ``numerator`` by ``denominator``, optionally rounding half to even.

    Scaling before the division keeps ties exact, so floating-point error can't round them the wrong way.
    """
    numerator = as_column(numerator).cast("double")
    if decimals is None:
        return try_divide(numerator, denominator)
    return rint(try_divide(numerator * 10**decimals, denominator)) / 10**decimals


def percent(
    numerator: ColumnOrName, denominator: ColumnOrName, decimals: int | None = None
) -> Column:
    """Return ``ratio`` as a percentage."""
    return ratio(as_column(numerator) * 100.0, denominator, decimals)


def share_of_total(count: ColumnOrName, by: Sequence[str] = ()) -> Column:
    """Divide a count by its total over a window partitioned by ``by``. Intended for small summary tables."""
    return ratio(count, F.sum(count).over(Window.partitionBy(*by)))
