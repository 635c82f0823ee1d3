"""Top-k lists and previews."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, count, desc, row_number

from shelfmark.functions import ColumnOrName
from shelfmark.scratch import ScratchTable

_PREVIEW_OVERSAMPLE_FACTOR = 20


def order_by_count_desc(df: DataFrame, count_col: str) -> DataFrame:
    """Order by ``count_col`` descending, breaking ties by the other columns ascending with nulls last."""
    return df.orderBy(
        desc(count_col),
        *(asc_nulls_last(name) for name in df.columns if name != count_col)
    )


def top_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the limit map-side before the shuffle, so each task shuffles at most ``n`` rows per group, even
    for a heavily skewed one.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)


def preview(df: DataFrame, n: int, order_by: Sequence[str] = ()) -> DataFrame:
    """Return ``n`` arbitrary rows, or the first ``n`` by ``order_by`` for a deterministic result."""
    if order_by:
        df = df.orderBy(*(asc_nulls_last(name) for name in order_by))
    return df.limit(n)


def distinct_preview(df: DataFrame, n: int) -> DataFrame:
    """Return ``n`` arbitrary distinct rows, deduplicating the whole table only if its first rows yield too few."""
    sample = ScratchTable(
        df.limit(n * _PREVIEW_OVERSAMPLE_FACTOR).distinct().limit(n), count=count("*")
    )
    return sample.rows if sample.metrics["count"] == n else df.distinct().limit(n)
