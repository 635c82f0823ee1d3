"""Approximate aggregations. Each scans its table once and shuffles only small, mergeable summaries."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    posexplode_outer,
    struct,
    trim,
    when,
    xxhash64,
)

from shelfmark.functions.authors import split_authors, is_valid_name
from shelfmark.functions.missing import is_present
from shelfmark.operators.cleaning import with_year
from shelfmark.session import target_parallelism

PERCENTILES = (1, 10, 25, 50, 75, 90, 99)

# A HyperLogLog sketch with 2**k registers has a standard error of about 1.04 / 2**(k / 2): 0.6% and 1.6% here.
_TABLE_SKETCH_LG_K = 15
_GROUP_SKETCH_LG_K = 12

_COUNT_BATCH_BYTES = 32 << 20


def _limit_partitions(df: DataFrame) -> DataFrame:
    """Coalesce to avoid one sketch per input split, since a single task has to merge all sketches of a group."""
    return df.coalesce(target_parallelism(df.sparkSession))


def approx_distinct_values(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Return the exact non-null count and the approximate distinct count for each column."""
    # Values are hashed first because the sketch would ignore empty strings.
    hashes = {name: when(isnotnull(name), xxhash64(name)) for name in columns}
    summaries = [
        struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            count(name).alias("non_null_rows"),
            hll_sketch_estimate(hll_sketch_agg(hashed, _TABLE_SKETCH_LG_K)).alias(
                "approx_distinct"
            ),
        )
        for name, hashed in hashes.items()
    ]
    return (
        _limit_partitions(df)
        .agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
    )


def approx_journal_authors(metadata: DataFrame) -> DataFrame:
    """Count rows and estimate distinct authors at each rollup ``level``: ``journal_year``, ``journal`` and ``all``.

    Only rows with a journal and a year count. Authors are sketched once, and the higher levels merge those sketches.
    """
    valid_df = with_year(metadata).filter(is_present("journal") & isnotnull("year"))
    exploded_df = valid_df.select(
        "journal", "year", posexplode_outer(split_authors()).alias("position", "piece")
    )
    author = trim("piece")
    by_year = exploded_df.groupBy("journal", "year").agg(
        count_if(coalesce("position", lit(0)) == 0).alias("n"),
        hll_sketch_agg(when(is_valid_name(author), author), _GROUP_SKETCH_LG_K).alias(
            "sketch"
        ),
    )
    rollup_aggs = (
        coalesce(F.sum("n"), lit(0)).alias("n"),
        hll_union_agg("sketch", True).alias("sketch"),
    )
    by_journal = by_year.groupBy("journal").agg(*rollup_aggs)
    rollup_df = by_year.withColumn("level", lit("journal_year"))
    for level, level_df in (
        ("journal", by_journal),
        ("all", by_journal.agg(*rollup_aggs)),
    ):
        rollup_df = rollup_df.unionByName(
            level_df.withColumn("level", lit(level)), allowMissingColumns=True
        )
    return rollup_df.select(
        "level",
        "journal",
        "year",
        "n",
        hll_sketch_estimate("sketch").alias("approx_authors"),
    )


def approx_score_quantiles(
    keywords: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of the non-missing scores per phrase length. The rank error is at most ``n / accuracy``."""
    scores = percentile_approx(
        "keyword_score", [percentile / 100 for percentile in percentiles], accuracy
    )
    groups = _limit_partitions(keywords.filter(col("keyword_score") >= 0)).groupBy(
        "keyword_tokens"
    )
    quantiles = groups.agg(count("*").alias("n"), scores.alias("scores")).select(
        "*", posexplode("scores")
    )
    percentile = get(lit(list(percentiles)), "pos")
    return quantiles.select(
        "keyword_tokens", percentile.alias("percentile"), "n", col("col").alias("score")
    )


def approx_frequent_keywords(keywords: DataFrame, support: float = 0.001) -> DataFrame:
    """Return every phrase whose fraction of ``total_rows`` is at least ``support``, and none below ``0.75 * support``.

    Each task counts one buffer of rows at a time and emits only the phrases above ``support / 4`` of that buffer.
    The long tail is never shuffled, and ``approx_count`` undercounts by at most ``support / 4 * total_rows``.
    """
    max_error = support / 4
    max_buffer_bytes = _COUNT_BATCH_BYTES

    def count_frequent(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(buffer)
        counts = table.group_by("keywords", use_threads=False).aggregate(
            [([], "count_all")]
        )
        return counts.filter(
            pc.greater(counts["count_all"], max_error * len(table))
        ).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            buffer_bytes += batch.nbytes
            if buffer_bytes >= max_buffer_bytes:
                yield from count_frequent(buffer)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield from count_frequent(buffer)

    phrases = keywords.select("keywords").dropna()
    partial_counts = phrases.mapInArrow(
        count_partition, "keywords string, count_all bigint"
    )
    counts = partial_counts.groupBy("keywords").agg(
        F.sum("count_all").alias("approx_count")
    )
    counts = counts.withColumn("total_rows", phrases.groupBy().count().scalar())
    return counts.filter(
        col("approx_count") >= (support - max_error) * col("total_rows")
    )
