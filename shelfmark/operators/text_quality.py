"""Audit and repair the text encoding of titles, authors and journals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull

from shelfmark.functions import prevent_inlining
from shelfmark.functions.encodings import detect_encoding, repaired_mojibake
from shelfmark.functions.ratios import share_of_total
from shelfmark.schemas import TEXT_COLUMNS

LABEL_PREFIX = "predicted_encoding_"


def label_encodings(
    metadata: DataFrame, columns: Sequence[str] = TEXT_COLUMNS, limit: int | None = None
) -> DataFrame:
    """Return ``columns`` followed by their detected encoding labels, optionally for ``limit`` arbitrary rows."""
    df = metadata if limit is None else metadata.limit(limit)
    return df.select(
        *columns,
        *(detect_encoding(name).alias(LABEL_PREFIX + name) for name in columns)
    )


def encoding_combinations(
    metadata: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Count rows per combination of encoding labels, excluding rows where any of ``columns`` is null or empty."""
    for name in columns:
        metadata = metadata.filter(col(name) != "")
    label_columns = [LABEL_PREFIX + name for name in columns]
    return (
        label_encodings(metadata, columns)
        .groupBy(*label_columns)
        .agg(count("*").alias("n"))
    )


def encoding_distribution(
    metadata: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Count rows per column and encoding label, with each label's ``proportion`` within its column.

    Rows where any of ``columns`` is null or empty are excluded.
    """
    # Four labels yield only a few dozen combinations, so coalesce to one partition to avoid further shuffles.
    combinations = (
        encoding_combinations(metadata, columns).toDF(*columns, "n").coalesce(1)
    )
    labels = combinations.unpivot("n", list(columns), "column_name", "encoding")
    counts = labels.groupBy("column_name", "encoding").agg(F.sum("n").alias("n"))
    return counts.withColumn("proportion", share_of_total("n", by=["column_name"]))


def mojibake_repairs(
    metadata: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Return one row per repairable value, with its ``dkey``, ``column_name``, ``original`` and ``repaired`` text."""
    values = metadata.unpivot("dkey", list(columns), "column_name", "original")
    return values.withColumn(
        "repaired", prevent_inlining(repaired_mojibake("original"))
    ).filter(isnotnull("repaired"))


def repair_mojibake(
    metadata: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Repair mojibake in ``columns`` where possible, leaving all other values unchanged."""
    return metadata.withColumns(
        {name: coalesce(repaired_mojibake(name), name) for name in columns}
    )
