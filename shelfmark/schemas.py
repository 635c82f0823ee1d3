"""Schemas of the tables that make up a publication collection."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Names of the two main tables and the derived metadata tables, used in both collections and output folders.
METADATA_TABLE = "pub_metadata"
KEYWORD_TABLE = "pub_keywords"
CLEAN_TABLE = "metadata_clean"
RECENT_TABLE = "metadata_recent"

_TEXT = StringType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# doc_* values are extracted from the file, meta_* values come from the catalogue, and the unprefixed column holds
# the selected value.
METADATA_SCHEMA = _schema(
    dkey=_TEXT,
    raw_id=LongType(),
    meta_key=_TEXT,
    doc_doi=_TEXT,
    meta_doi=_TEXT,
    doi=_TEXT,
    doi_flag=_TEXT,
    isbn=_TEXT,
    journal=_TEXT,
    doc_title=_TEXT,
    meta_title=_TEXT,
    title=_TEXT,
    doc_pub_date=_TEXT,
    meta_pub_date=_TEXT,
    pub_date=_TEXT,
    author=_TEXT,
    doc_author=_TEXT,
    meta_author=_TEXT,
    doc_size=LongType(),
    insert_date=DateType(),
    multi_row_flag=_TEXT,
)

# One row per key phrase of a document. A lower score means a more relevant phrase.
KEYWORDS_SCHEMA = _schema(
    dkey=_TEXT,
    keywords=_TEXT,
    keywords_lc=_TEXT,
    keyword_tokens=IntegerType(),
    keyword_score=DoubleType(),
    doc_count=IntegerType(),
    insert_date=DateType(),
)

DUMP_LINES_SCHEMA = _schema(file_name=_TEXT, line_no=LongType(), line_text=_TEXT)
DUMP_ARCHIVES_SCHEMA = _schema(file_name=_TEXT, file_bytes=BinaryType())
KEYWORD_STAGE_SCHEMA = _schema(
    chunk_name=_TEXT, **dict.fromkeys(KEYWORDS_SCHEMA.names, _TEXT)
)
SOURCE_LABELS_SCHEMA = _schema(dkey=_TEXT, source_type=_TEXT)
WATCH_LIST_SCHEMA = _schema(entry_kind=_TEXT, entry=_TEXT)
JOURNAL_ALIASES_SCHEMA = _schema(alias_name=_TEXT, journal=_TEXT)
EXTERNAL_JOURNALS_SCHEMA = _schema(journal=_TEXT, publications=LongType())
EXTERNAL_AUTHORS_SCHEMA = _schema(author=_TEXT, publications=LongType())

# Deduplication key: metadata rows that match on these columns are the same bibliographic record.
RECORD_COLUMNS = ("dkey", "title", "doi", "author", "pub_date", "journal")

# Searchable free-text columns, which are prone to encoding errors.
TEXT_COLUMNS = ("title", "author", "journal")
