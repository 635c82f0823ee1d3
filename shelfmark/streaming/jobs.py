"""Streaming job definitions.

Rows can arrive months late and must still be processed, so no job uses a watermark. Each returns its running query.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    datediff,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shelfmark.functions import row_digest
from shelfmark.functions.missing import Rule, is_present, is_missing
from shelfmark.operators.cleaning import recent_rows, with_year
from shelfmark.operators.keyword_quality import has_invalid_key
from shelfmark.plans.warehouse import Warehouse
from shelfmark.schemas import KEYWORDS_SCHEMA, RECORD_COLUMNS
from shelfmark.session import run_concurrently
from shelfmark.sources.dumps import parse_dump_records, rejected_lines
from shelfmark.streaming.running import Pace, start, make_upsert_writer

INGESTED_TABLE = "ingested_records"
INGEST_QUARANTINE_TABLE = "ingest_quarantine"
LIVE_RECENT_TABLE = "metadata_recent_live"
JOURNAL_SUMMARY_TABLE = "journal_summary"
DAILY_QUALITY_TABLE = "keyword_quality_by_day"
COMPLETE_DOCUMENT_TABLE = "complete_documents"


def ingest_dump_lines(
    lines: DataFrame,
    warehouse: Warehouse,
    pace: Pace = Pace(),
    schema: StructType = KEYWORDS_SCHEMA,
) -> StreamingQuery:
    """Ingest dump lines exactly once, appending valid records to the typed table and quarantining rejected lines."""
    records_table = warehouse[INGESTED_TABLE]
    quarantine_table = warehouse[INGEST_QUARANTINE_TABLE]
    lineage_columns = [name for name in lines.columns if name != "line_text"]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch.sparkSession,
            lambda: records_table.append(
                parse_dump_records(batch, schema, *lineage_columns), batch_id
            ),
            lambda: quarantine_table.append(rejected_lines(batch, schema), batch_id),
        )

    return start(lines, "append", [records_table, quarantine_table], write_batch, pace)


def _deduplicate_within_batches(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` within each Arrow batch. Only the key column is sent to Python workers.

    Streaming deduplication has no map-side step, so all duplicates of a hot key would be shuffled to one task.
    """

    @arrow_udf("boolean")
    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        mask = np.zeros(len(keys), dtype=bool)
        mask[np.unique(keys.dictionary_encode().indices, return_index=True)[1]] = True
        return pa.array(mask)

    return rows.filter(is_first_occurrence.asNondeterministic()(key))


def maintain_recent_metadata(
    metadata: DataFrame,
    warehouse: Warehouse,
    pace: Pace = Pace(),
    as_of_year: int | None = None,
) -> StreamingQuery:
    """Deduplicate and append recent records. The state store holds a 32-byte digest per record, not its text."""
    table = warehouse[LIVE_RECENT_TABLE]
    digest = row_digest(*RECORD_COLUMNS)
    records = _deduplicate_within_batches(
        recent_rows(metadata, as_of_year).withColumn("digest", digest), "digest"
    )
    deduplicated = with_year(records.dropDuplicates(["digest"]).drop("digest"))
    return start(deduplicated, "append", [table], table.append, pace, large_state=True)


def maintain_journal_summary(
    metadata: DataFrame, warehouse: Warehouse, pace: Pace = Pace()
) -> StreamingQuery:
    """Upsert each journal's publication count, first and last year, and latest insert date."""
    table = warehouse[JOURNAL_SUMMARY_TABLE]
    summary = (
        with_year(metadata)
        .groupBy("journal")
        .agg(
            count("title").alias("publications"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.max("insert_date").alias("last_insert_date"),
        )
    )
    return start(summary, "update", [table], make_upsert_writer(table, "journal"), pace)


def monitor_keyword_quality(
    keywords: DataFrame, warehouse: Warehouse, pace: Pace = Pace()
) -> StreamingQuery:
    """Track key, phrase and score quality per insert date. There are few dates, so each batch overwrites the table."""
    table = warehouse[DAILY_QUALITY_TABLE]
    is_score_missing = is_missing("keyword_score", Rule.NEGATIVE, null_is_missing=True)
    daily_metrics = keywords.groupBy("insert_date").agg(
        count("*").alias("n"),
        count_if(has_invalid_key()).alias("bad_keys"),
        count_if(~is_present("keywords")).alias("missing_phrases"),
        count_if(is_score_missing).alias("missing_scores"),
        avg(when(~is_score_missing, col("keyword_score"))).alias("avg_score"),
    )
    return start(
        daily_metrics, "complete", [table], lambda batch, _: table.replace(batch), pace
    )


def match_documents(
    metadata: DataFrame, keywords: DataFrame, warehouse: Warehouse, pace: Pace = Pace()
) -> StreamingQuery:
    """Upsert a row for each document that has both metadata and keywords, with the lag between them in days.

    A stream-stream join would keep every row in state. Aggregating the union stores two dates per key, and partial
    aggregation reduces hot keys before the shuffle.
    """
    table = warehouse[COMPLETE_DOCUMENT_TABLE]
    events = metadata.select(
        "dkey", "insert_date", lit(True).alias("is_metadata")
    ).union(keywords.select("dkey", "insert_date", lit(False)))
    is_metadata = col("is_metadata")
    insert_date = col("insert_date")
    documents = (
        events.filter(is_present("dkey"))
        .groupBy("dkey")
        .agg(
            F.min(when(is_metadata, insert_date)).alias("metadata_date"),
            F.min(when(~is_metadata, insert_date)).alias("keyword_date"),
            (F.min(is_metadata) != F.max(is_metadata)).alias("complete"),
        )
    )
    lag_days = datediff("keyword_date", "metadata_date")
    complete_documents = (
        documents.filter("complete").drop("complete").withColumn("lag_days", lag_days)
    )
    return start(
        complete_documents,
        "update",
        [table],
        make_upsert_writer(table, "dkey"),
        pace,
        large_state=True,
    )
