"""Change detection between an incoming delivery and the existing table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, when

from shelfmark.functions.missing import is_present
from shelfmark.operators.joins import prefilter_by_hash


def _count_row_versions(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in the existing (``held``) and incoming (``delivered``) data.

    Unlike a join, grouping treats nulls as equal and partially aggregates duplicates before the shuffle.
    """
    union_df = incoming_df.withColumn("_held", lit(False)).unionByName(
        existing_df.withColumn("_held", lit(True))
    )
    return union_df.groupBy(*incoming_df.columns).agg(
        count_if("_held").alias("held"), count_if(~col("_held")).alias("delivered")
    )


def find_new_rows(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the distinct incoming rows that have no exact match in the existing table."""
    candidates = prefilter_by_hash(existing_df, incoming_df, incoming_df.columns)
    return (
        _count_row_versions(candidates, incoming_df)
        .filter(col("held") == 0)
        .drop("held", "delivered")
    )


def delivery_diff(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Classify each incoming document as ``new``, ``unchanged`` or ``changed``.

    ``added`` counts the distinct rows found only in the delivery, and ``dropped`` those only in the existing table.
    """
    incoming_df = incoming_df.filter(is_present("dkey"))
    versions = _count_row_versions(
        prefilter_by_hash(
            existing_df.filter(is_present("dkey")), incoming_df, ["dkey"]
        ),
        incoming_df,
    )
    documents = versions.groupBy("dkey").agg(
        F.sum("held").alias("held_rows"),
        F.sum("delivered").alias("delivered_rows"),
        count_if(col("held") == 0).alias("added"),
        count_if(col("delivered") == 0).alias("dropped"),
    )
    status = when(col("held_rows") == 0, "new").when(
        expr("added + dropped = 0"), "unchanged"
    )
    return documents.filter(col("delivered_rows") > 0).select(
        "dkey",
        status.otherwise("changed").alias("status"),
        "held_rows",
        "delivered_rows",
        "added",
        "dropped",
    )
