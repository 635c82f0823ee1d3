"""The input tables of a publication collection."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shelfmark import schemas
from shelfmark.operators import cleaning
from shelfmark.sources.tables import Table


def clean_table_lineage(state: str | None, trim: bool = False) -> dict:
    """Return the lineage metadata for a clean table derived from the merged table at ``state``."""
    return {"state": state, "trim": trim}


def recent_table_lineage(
    state: str | None, as_of_year: int | None, years: int = cleaning.RECENT_YEARS
) -> dict:
    """Return the lineage metadata for a recent table derived from the merged table at ``state``."""
    return {
        "state": state,
        "years": list(cleaning.recent_year_range(as_of_year, years)),
    }


class Collection:
    """A folder of input tables, each either a versioned table or a plain ``<name>.parquet`` file or folder.

    Tables are read with their declared schemas to avoid a schema inference job.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def _read(self, name: str, schema: StructType) -> DataFrame:
        table = Table(self.spark, self.folder, name)
        if table.current():
            return table.read()
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    @property
    def metadata(self) -> DataFrame:
        """The merged catalogue before any cleaning, with one or more rows per document."""
        return self._read(schemas.METADATA_TABLE, schemas.METADATA_SCHEMA)

    @property
    def metadata_state(self) -> str | None:
        """A state token that changes whenever the merged table does, or None for plain Parquet files."""
        version = Table(self.spark, self.folder, schemas.METADATA_TABLE).current()
        return version and version.state

    def _if_current(self, name: str, lineage: dict) -> DataFrame | None:
        table = Table(self.spark, self.folder, name)
        version = lineage["state"] and table.current()
        return table.rows_of(version) if version and version.source == lineage else None

    def stored_clean(self) -> DataFrame | None:
        """Return the stored clean table, or None if it is missing or stale."""
        return self._if_current(
            schemas.CLEAN_TABLE, clean_table_lineage(self.metadata_state)
        )

    def stored_recent(self, as_of_year: int | None = None) -> DataFrame | None:
        """Return the stored recent table, or None if it is missing, is stale or covers a different year range."""
        return self._if_current(
            schemas.RECENT_TABLE, recent_table_lineage(self.metadata_state, as_of_year)
        )

    @property
    def clean(self) -> DataFrame:
        """The main columns plus the publication year, read from the stored table if up to date, otherwise derived."""
        return self.stored_clean() or cleaning.clean_metadata(self.metadata)

    def recent(
        self, as_of_year: int | None = None, with_repeats: bool = False
    ) -> DataFrame:
        """Return the distinct recent records, read from the stored table if up to date, otherwise derived.

        Callers that tolerate duplicates and don't need the year column can set ``with_repeats`` to skip the
        deduplication shuffle.
        """
        derive = cleaning.recent_rows if with_repeats else cleaning.recent_metadata
        return self.stored_recent(as_of_year) or derive(self.metadata, as_of_year)

    @property
    def keywords(self) -> DataFrame:
        """The key phrases extracted from the documents."""
        return self._read(schemas.KEYWORD_TABLE, schemas.KEYWORDS_SCHEMA)

    @property
    def metadata_delivery(self) -> DataFrame:
        """Raw metadata dump lines pending ingestion."""
        return self._read("meta_dump_lines", schemas.DUMP_LINES_SCHEMA)

    @property
    def keyword_delivery(self) -> DataFrame:
        """Raw keyword dump lines pending ingestion."""
        return self._read("keyword_dump_lines", schemas.DUMP_LINES_SCHEMA)

    @property
    def downloads(self) -> DataFrame:
        """Downloaded archives with their binary content."""
        return self._read("dump_archives", schemas.DUMP_ARCHIVES_SCHEMA)

    @property
    def keyword_stage(self) -> DataFrame:
        """Staged keyword dump lines, split into fields but not decoded."""
        return self._read("keyword_stage", schemas.KEYWORD_STAGE_SCHEMA)

    @property
    def source_labels(self) -> DataFrame:
        """Manual labels that classify a document as an article, a chapter or a conference paper."""
        return self._read("source_labels", schemas.SOURCE_LABELS_SCHEMA)

    @property
    def journal_aliases(self) -> DataFrame:
        """A mapping from journal name variants to canonical names."""
        return self._read("journal_aliases", schemas.JOURNAL_ALIASES_SCHEMA)

    @property
    def external_journals(self) -> DataFrame:
        """Publication counts per journal from an external citation index."""
        return self._read("external_journals", schemas.EXTERNAL_JOURNALS_SCHEMA)

    @property
    def external_authors(self) -> DataFrame:
        """Publication counts per author from an external citation index."""
        return self._read("external_authors", schemas.EXTERNAL_AUTHORS_SCHEMA)

    def watched(self, kind: str) -> DataFrame:
        """Return the watch list entries of one kind (journal, author, term or dkey) as an ``entry`` column."""
        return (
            self._read("watch_list", schemas.WATCH_LIST_SCHEMA)
            .filter(col("entry_kind") == kind)
            .select("entry")
        )


def create_entries(spark: SparkSession, values: Iterable[str]) -> DataFrame:
    """Create a DataFrame of names, terms or keys with the same schema as ``Collection.watched``."""
    return spark.createDataFrame([(value,) for value in values], "entry string")


def create_external_counts(
    spark: SparkSession, rows: Iterable[tuple[str, int | str | None]], key_col: str
) -> DataFrame:
    """Create a comparison table from (name, count) pairs. ``key_col`` is the name of the first column."""
    typed_rows = [(name, None if count is None else int(count)) for name, count in rows]
    return spark.createDataFrame(typed_rows, f"{key_col} string, publications bigint")
