"""Data quality checks for the free-text publication dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from shelfmark.functions.dates import OTHER_FORMAT, date_format_label, extract_year
from shelfmark.functions.ratios import ratio
from shelfmark.operators.ranking import order_by_count_desc
from shelfmark.scratch import stash


def date_validity(metadata: DataFrame, trim: bool = False) -> DataFrame:
    """Return one row with the counts of invalid and valid dates. A valid date starts with a year."""
    valid_count = F.count(extract_year("pub_date", trim))
    return metadata.agg(
        (F.count("*") - valid_count).alias("invalid_dates"),
        valid_count.alias("valid_dates"),
    )


def invalid_date_rate(clean_df: DataFrame) -> DataFrame:
    """Return the count and proportion (0 to 1) of rows with a null year."""
    null_count = count_if(isnull("year"))
    return clean_df.agg(
        null_count.alias("invalid_count"),
        ratio(null_count, F.count("*")).alias("invalid_proportion"),
    )


def invalid_date_values(metadata: DataFrame, trim: bool = False) -> DataFrame:
    """Count publications per date with no parseable year, including null, most frequent first."""
    invalid_df = metadata.withColumn("year", extract_year("pub_date", trim)).filter(
        isnull("year")
    )
    return order_by_count_desc(
        invalid_df.groupBy("year", "pub_date").agg(F.count("title").alias("frequency")),
        "frequency",
    )


def date_counts(metadata: DataFrame) -> DataFrame:
    """Count the ``rows`` per distinct date, and those with a non-null key (``keyed``) or title (``titled``).

    Dates have low cardinality, so the checks below start from these counts and also accept them in place of metadata.
    """
    if "keyed" in metadata.columns:
        return metadata
    count_columns = {"rows": "*", "keyed": "dkey", "titled": "title"}
    available = {
        name: column
        for name, column in count_columns.items()
        if column in ("*", *metadata.columns)
    }
    return metadata.groupBy("pub_date").agg(
        *(F.count(column).alias(name) for name, column in available.items())
    )


def date_quality_audit(metadata: DataFrame, trim: bool = False) -> DataFrame:
    """Return ``valid`` and ``invalid`` totals with proportions, then one ``invalid_value`` row per invalid date."""
    dates = stash(date_counts(metadata)).withColumn(
        "year", extract_year("pub_date", trim)
    )
    total, valid = (
        zeroifnull(F.sum(count))
        for count in ("rows", when(isnotnull("year"), col("rows")))
    )
    counts = dates.agg(
        total.alias("rows"), valid.alias("valid"), (total - valid).alias("invalid")
    )
    summary = counts.unpivot("rows", ["valid", "invalid"], "section", "n").withColumn(
        "proportion", ratio("n", "rows")
    )
    invalid_df = dates.filter(isnull("year")).selectExpr(
        "'invalid_value' AS section", "pub_date", "titled AS n"
    )
    audit = summary.unionByName(
        order_by_count_desc(invalid_df, "n"), allowMissingColumns=True
    )
    return audit.select("section", "pub_date", "n", "proportion")


def date_format_counts(metadata: DataFrame) -> DataFrame:
    """Count rows per date format under both the ``original`` and the ``corrected`` rules."""
    labelled_df = (
        date_counts(metadata)
        .withColumns(
            {
                "original": date_format_label(),
                "corrected": date_format_label(corrected=True),
            }
        )
        .unpivot("rows", ["original", "corrected"], "rules", "date_format")
    )
    return labelled_df.groupBy("rules", "date_format").agg(F.sum("rows").alias("n"))


def uncaptured_dates(metadata: DataFrame, corrected: bool = False) -> DataFrame:
    """Count rows with a non-null key per date that matches no format, including the year-and-hyphen catch-all."""
    unmatched_df = date_counts(metadata).filter(
        date_format_label(catch_all=True, corrected=corrected) == OTHER_FORMAT
    )
    return unmatched_df.select("pub_date", col("keyed").alias("n"))


def top_uncaptured_dates(
    metadata: DataFrame, n: int = 100, total: int | None = None
) -> DataFrame:
    """Return the ``n`` most frequent unmatched dates with their percentage of ``total`` (default: the row count)."""
    row_count = (
        date_counts(metadata).agg(F.sum("rows")).scalar()
        if total is None
        else lit(total)
    )
    return (
        order_by_count_desc(uncaptured_dates(metadata), "n")
        .limit(n)
        .withColumn("pct_of_total", ratio("n", row_count, 6) * 100)
    )
