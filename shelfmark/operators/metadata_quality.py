"""Data quality checks for duplicates and inconsistencies in the metadata."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from shelfmark.functions import row_digest
from shelfmark.functions.dates import extract_year
from shelfmark.functions.missing import is_present, null_if_placeholder
from shelfmark.functions.ratios import percent
from shelfmark.operators.cleaning import count_duplicates
from shelfmark.operators.completeness import missing_flags
from shelfmark.schemas import METADATA_SCHEMA, RECORD_COLUMNS

# Rows that match on these columns are duplicates, regardless of their ids and their file or catalogue DOI and title.
DUPLICATE_KEY = (
    "dkey",
    "doi",
    "journal",
    "title",
    "doc_pub_date",
    "meta_pub_date",
    "doc_author",
    "meta_author",
    "doc_size",
    "insert_date",
    "multi_row_flag",
    "author",
    "pub_date",
)

# The multi_row_flag value that the publisher uses to mark known duplicates.
MULTI_ROW_FLAG = "multi-row"

# Fields that both the file (doc_) and the catalogue (meta_) supply.
MULTI_SOURCE_FIELDS = ("doi", "title", "pub_date", "author")


def _sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def metadata_duplicates(
    metadata: DataFrame, keys: Sequence[str] = DUPLICATE_KEY
) -> DataFrame:
    """Count duplicate rows by ``keys``, excluding the first row of each group. Nulls compare as equal.

    Only a digest of each row is shuffled, not its titles and author lists.
    """
    digests = metadata.select(row_digest(*keys).alias("digest"))
    return count_duplicates(digests).agg(
        _sum_or_zero(col("copies") - 1).alias("duplicate_count")
    )


def duplicate_groups(
    metadata: DataFrame, keys: Sequence[str] = DUPLICATE_KEY
) -> DataFrame:
    """Count the extra rows and distinct ``versions`` in each duplicate group. Exact copies count as one version."""
    groups = count_duplicates(metadata).groupBy(*keys)
    counts = groups.agg(
        (F.sum("copies") - 1).alias("duplicate_count"), F.count("*").alias("versions")
    )
    return counts.filter(col("duplicate_count") > 0)


def multi_row_share(
    metadata: DataFrame, flag: str | None = MULTI_ROW_FLAG
) -> DataFrame:
    """Return the count and percentage of rows with ``flag``, or a breakdown by flag value if ``flag`` is None."""
    counts = metadata.groupBy("multi_row_flag").agg(
        F.count("*").alias("duplicate_count")
    )
    shares = counts.withColumn(
        "pct_of_total",
        percent("duplicate_count", metadata.groupBy().count().scalar(), 2),
    )
    return (
        shares
        if flag is None
        else shares.filter(col("multi_row_flag") == flag).drop("multi_row_flag")
    )


def multi_row_flag_audit(metadata: DataFrame) -> DataFrame:
    """Count the rows with a duplicate key and the rows with a unique key for each flag value.

    A unique key has exactly one flag, so its row is counted from the per-key aggregate without a join back.
    """
    has_key = is_present("dkey")
    flag_counts = metadata.groupBy("multi_row_flag").agg(
        F.count("*").alias("n"), count_if(has_key).alias("keyed")
    )
    key_counts = (
        metadata.filter(has_key)
        .groupBy("dkey")
        .agg(F.count("*").alias("rows"), F.max("multi_row_flag").alias("flag"))
    )
    unique_keys = (
        key_counts.filter(col("rows") == 1)
        .select("flag", "rows")
        .toDF("multi_row_flag", "single")
    )
    groups = flag_counts.unionByName(unique_keys, allowMissingColumns=True).groupBy(
        "multi_row_flag"
    )
    return groups.agg(
        *(_sum_or_zero(name).alias(name) for name in ("n", "keyed", "single"))
    ).select(
        "multi_row_flag",
        "n",
        percent("n", metadata.groupBy().count().scalar(), 2).alias("pct_of_total"),
        (col("keyed") - col("single")).alias("repeated_key_rows"),
        col("single").alias("single_key_rows"),
    )


def quality_summary(metadata: DataFrame) -> DataFrame:
    """Report missing values per column, duplicates, flagged rows and invalid dates, each as ``n`` and ``pct``.

    All metrics share the shuffle that finds the duplicates, so the table is scanned only once.
    """
    checks = {
        ("missing", name): flag for name, flag in missing_flags(METADATA_SCHEMA).items()
    }
    checks["multi_row", None] = col("multi_row_flag") == MULTI_ROW_FLAG
    checks["invalid_date", None] = extract_year().isNull()

    non_key_columns = [
        name for name in METADATA_SCHEMA.names if name not in DUPLICATE_KEY
    ]
    groups = metadata.groupBy(*DUPLICATE_KEY).agg(
        F.count("*").alias("copies"),
        *(count_if(checks["missing", name]).alias(name) for name in non_key_columns),
    )
    copies = col("copies")
    counts = {metric: when(condition, copies) for metric, condition in checks.items()}
    counts.update({("missing", name): col(name) for name in non_key_columns})
    counts["duplicate", None] = copies - 1
    metric_structs = [
        struct(
            lit(section).alias("section"),
            lit(name).alias("column_name"),
            _sum_or_zero(count).alias("n"),
        )
        for (section, name), count in counts.items()
    ]
    totals = groups.agg(
        F.sum(copies).alias("rows"), array(*metric_structs).alias("lines")
    )
    return (
        totals.select(inline("lines"), "rows")
        .withColumn("pct", percent("n", "rows", 2))
        .drop("rows")
    )


def source_field_agreement(
    metadata: DataFrame, fields: Sequence[str] = MULTI_SOURCE_FIELDS
) -> DataFrame:
    """Compare the file and catalogue values of each field, and count how often each source was chosen."""

    def compare_sources(field: str) -> Column:
        chosen = col(field)
        doc = col(f"doc_{field}")
        meta = col(f"meta_{field}")
        relation = (
            when(doc.isNull(), when(meta.isNull(), "neither").otherwise("meta_only"))
            .when(meta.isNull(), "doc_only")
            .when(doc == meta, "equal")
            .otherwise("differ")
        )
        return struct(
            lit(field).alias("field"),
            relation.alias("relation"),
            (chosen == doc).alias("took_doc"),
            (chosen == meta).alias("took_meta"),
        )

    source_columns = {
        name: null_if_placeholder(name)
        for field in fields
        for name in (f"doc_{field}", f"meta_{field}")
    }
    comparisons = metadata.withColumns(source_columns).select(
        inline(array(*map(compare_sources, fields)))
    )
    return comparisons.groupBy("field", "relation").agg(
        F.count("*").alias("n"),
        *(count_if(name).alias(name) for name in ("took_doc", "took_meta")),
    )


def journal_quality_scorecard(metadata: DataFrame) -> DataFrame:
    """Report duplicates, missing values and invalid dates per journal. Missing journals are grouped under null."""
    records = count_duplicates(
        metadata.withColumn("journal", null_if_placeholder("journal")).select(
            *RECORD_COLUMNS
        )
    )
    checks = {
        f"pct_missing_{name}": ~is_present(name) for name in ("doi", "title", "author")
    }
    checks["pct_invalid_date"] = extract_year().isNull()
    copies = col("copies")
    return records.groupBy("journal").agg(
        F.sum(copies).alias("n"),
        F.sum(copies - 1).alias("duplicate_rows"),
        *(
            percent(_sum_or_zero(when(condition, copies)), F.sum(copies)).alias(name)
            for name, condition in checks.items()
        ),
    )
