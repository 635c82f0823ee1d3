"""Running totals over groups, or whole tables, that are too large for a single window partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id

from shelfmark.llm.corpus import join_null_safe
from shelfmark.scratch import stash


def running_total(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[str],
    output_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the inclusive cumulative sum of ``value_col`` within each ``by`` group.

    ``order_by`` sorts ascending with nulls last, and must be unique within a group. Rows are range-partitioned evenly,
    regardless of group boundaries. Each partition is summed independently and offset by the total of those before it.
    """
    sort_cols = [asc_nulls_last(column) for column in (*by, *order_by)]
    # Range boundaries are resampled every time a plan runs, so materialise the result before it is used twice.
    partitioned = stash(
        df.repartitionByRange(*sort_cols).withColumn("_range", spark_partition_id())
    )
    totals = partitioned.groupBy("_range", *by).agg(F.sum(value_col).alias("_total"))
    offset = F.sum("_total").over(Window.partitionBy(*by).orderBy("_range")) - col(
        "_total"
    )
    window = (
        Window.partitionBy("_range", *by)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = join_null_safe(
        partitioned,
        totals.select("_range", *by, offset.alias("_before")),
        ["_range", *by],
    )
    return with_offsets.withColumn(
        output_col, col("_before") + F.sum(value_col).over(window)
    ).drop("_range", "_before")
