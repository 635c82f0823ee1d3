"""Readers for staged chunks: Parquet files of dump lines that were split on tabs but not decoded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, struct
from pyspark.sql.types import StringType, StructField, StructType

from shelfmark.functions.dump_fields import partial_unescape_sql
from shelfmark.sources import files
from shelfmark.sources.dumps import ParseResult, convert_fields

CHUNK_PATTERN = "*.parquet.gz"


def read_chunks(
    spark: SparkSession, folder: str, schema: StructType, pattern: str = CHUNK_PATTERN
) -> DataFrame:
    """Read all chunks under ``folder`` as string columns plus ``chunk_name``. Columns are resolved by name."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in schema.names]
    )
    chunks = (
        spark.read.schema(string_schema)
        .options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .parquet(folder)
    )
    return chunks.select(files.source_file_name().alias("chunk_name"), *schema.names)


def parse_staged(staged: DataFrame, schema: StructType) -> ParseResult:
    """Convert staged rows to the schema's types.

    Rows where every field after the first is null are dump boilerplate and are dropped. Other rows with a null field
    are rejected as ``incomplete``. The trailing newline is stripped from the last field.
    """
    rows = staged.filter(coalesce(*schema.names[1:]).isNotNull())
    rows = rows.select("chunk_name", struct(*schema.names).alias("staged"))
    fields = [f"staged.`{name}`" for name in schema.names]
    is_incomplete = " OR ".join(f"{field} IS NULL" for field in fields)
    fields[-1] = "if(endswith({0}, chr(10)), left({0}, length({0}) - 1), {0})".format(
        fields[-1]
    )
    string_mask = [isinstance(column.dataType, StringType) for column in schema]
    fields = [
        partial_unescape_sql(field) if is_string else field
        for field, is_string in zip(fields, string_mask)
    ]
    return convert_fields(rows, schema, fields, is_incomplete, "incomplete")


def load_typed_chunks(
    spark: SparkSession, folder: str, schema: StructType, pattern: str = CHUNK_PATTERN
) -> DataFrame:
    """Read all chunks under ``folder`` and return the rows that convert successfully to ``schema``."""
    return parse_staged(read_chunks(spark, folder, schema, pattern), schema).records()
