"""Readers that parse plain-text database dumps without executing their SQL.

A dump consists of SQL statements, a ``COPY`` line, one tab-separated line per record, an end marker and a trailer.
Tabs and line feeds inside values are escaped, so lines can be parsed independently and files are splittable.
Lines without a tab are non-data lines; every other line is either a valid record or rejected.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, size, when
from pyspark.sql.types import StringType, StructType

from shelfmark.functions.dump_fields import (
    parse_field_sql,
    partial_unescape_sql,
    is_malformed_sql,
    safe_record_pattern,
)
from shelfmark.operators.joins import salted_join
from shelfmark.sources import files

COPY_PREFIX = "COPY"
END_MARKER = "\\."

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ParseResult:
    """Input rows with their parsed values and, for invalid rows, a rejection ``reason``."""

    rows: DataFrame
    schema: StructType
    origin: Sequence[str]

    def records(self, *source_cols: str) -> DataFrame:
        """Return the valid rows, selecting ``source_cols`` followed by the schema's columns."""
        return self.rows.filter("reason IS NULL").selectExpr(
            *source_cols, *(f"`{name}`" for name in self.schema.names)
        )

    def rejects(self) -> DataFrame:
        """Return the rejected input rows with their ``reason`` and, for bad values, the first invalid ``column_name``."""
        return self.rows.filter("reason IS NOT NULL").select(
            *self.origin, "reason", "column_name"
        )


def _projection_barrier_sql(columns: Iterable[str]) -> str:
    """Return SQL that adds columns through a generator, so the optimizer can't inline them at every reference."""
    return f"inline(array(struct({', '.join(columns)})))"


def convert_fields(
    df: DataFrame,
    schema: StructType,
    fields: Sequence[str],
    is_malformed: str,
    reason: str,
) -> ParseResult:
    """Convert partially unescaped ``fields``, given as SQL expressions, to the schema's types.

    Rows that match the SQL predicate ``is_malformed`` are rejected with ``reason``.
    """
    source_cols = [name for name in df.columns if not name.startswith("_")]
    raw_cols = {
        column.name: f"_field_{position}" for position, column in enumerate(schema)
    }
    df = df.selectExpr(
        *source_cols,
        _projection_barrier_sql(
            f"{field} AS {name}" for field, name in zip(fields, raw_cols.values())
        ),
    )

    value_exprs = {
        column.name: f"{parse_field_sql(raw_cols[column.name], column.dataType)} AS `{column.name}`"
        for column in schema
    }
    cast_types = {
        column.name: column.dataType
        for column in schema
        if not isinstance(column.dataType, StringType)
    }
    if cast_types:
        df = df.selectExpr(
            "*", _projection_barrier_sql(value_exprs.pop(name) for name in cast_types)
        )
    failure_cases = "".join(
        f" WHEN {is_malformed_sql(raw_cols[name], f'`{name}`', data_type)} THEN '{name}'"
        for name, data_type in cast_types.items()
    )
    validated_df = df.selectExpr(
        "*",
        f"CASE WHEN {is_malformed} THEN string(NULL){failure_cases} END AS column_name",
    ).selectExpr(
        *source_cols,
        f"CASE WHEN {is_malformed} THEN '{reason}' WHEN column_name IS NOT NULL THEN 'bad_value' END AS reason",
        "column_name",
        *(value_exprs.get(name, f"`{name}`") for name in schema.names),
    )
    return ParseResult(validated_df, schema, source_cols)


def parse_lines(lines_df: DataFrame, schema: StructType) -> ParseResult:
    """Split each ``line_text`` that contains a tab and parse its fields, preserving the other input columns."""
    if len(schema) < 2:
        raise ValueError(
            "Records of a single column have no tab and can't be told from the dump's SQL."
        )
    split_sql = _projection_barrier_sql(
        [f"split({partial_unescape_sql('line_text')}, chr(9)) AS _fields"]
    )
    df = lines_df.filter("contains(line_text, chr(9))").selectExpr("*", split_sql)
    df = df.withColumn("field_count", size("_fields"))
    fields = [f"get(_fields, {position})" for position in range(len(schema))]
    return convert_fields(
        df, schema, fields, f"field_count != {len(schema)}", "field_count"
    )


def prefilter_suspect_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Select potentially invalid lines with a single regex, which is much cheaper than parsing.

    The result includes all non-data and invalid lines, and very few valid records.
    """
    return lines_df.filter(~col("line_text").rlike(safe_record_pattern(schema)))


def parse_dump_records(
    lines_df: DataFrame, schema: StructType, *source_cols: str
) -> DataFrame:
    """Parse dump lines and return the valid records, selecting ``source_cols`` followed by the schema's columns."""
    return parse_lines(lines_df, schema).records(*source_cols)


def rejected_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the rejected lines with their ``field_count``, ``reason`` and first invalid ``column_name``."""
    return parse_lines(prefilter_suspect_lines(lines_df, schema), schema).rejects()


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read ``file_name`` and ``line_text`` from plain dump files, directory trees or globs, splitting on line feeds only.

    Logs a warning for dumps whose names start with an underscore or a dot, because Spark can't read hidden files.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    text_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    input_files = set(files.input_paths(text_df))
    for folder in sorted({path.rpartition("/")[0] for path in input_files} or paths):
        if hidden_files := files.names(spark, folder, "[_.]*.sql"):
            log.warning(
                "Rename %s in %s; hidden files are not loaded.", hidden_files, folder
            )
    return text_df.select(
        files.source_file_name().alias("file_name"), col("value").alias("line_text")
    )


def read_dump(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType
) -> DataFrame:
    """Read the valid records from plain dump files into a single typed DataFrame."""
    return parse_dump_records(read_lines(spark, paths), schema)


def audit_dump_files(lines_df: DataFrame) -> DataFrame:
    """Report each file's data section boundaries and line counts, given its numbered lines.

    ``status`` is ``no_copy``, ``cut_off`` (missing end marker), ``empty`` or ``ok``.
    """
    line_no = col("line_no")
    line_text = col("line_text")
    starts_df = (
        lines_df.filter(line_text.startswith(COPY_PREFIX))
        .groupBy("file_name")
        .agg(F.min(line_no).alias("copy_line"))
    )
    copy_line = col("copy_line")
    end_line = col("end_line")
    bounds_df = (
        starts_df.join(lines_df.filter(line_text == END_MARKER), "file_name", "left")
        .groupBy("file_name", "copy_line")
        .agg(F.min(when(line_no > copy_line, line_no)).alias("end_line"))
    )
    counts_df = (
        salted_join(
            lines_df.select("file_name", "line_no"), bounds_df, "file_name", "left"
        )
        .groupBy("file_name")
        .agg(
            count("*").alias("line_count"),
            F.min(copy_line).alias("copy_line"),
            F.min(end_line).alias("end_line"),
            count_if(
                (line_no > copy_line) & (end_line.isNull() | (line_no < end_line))
            ).alias("data_lines"),
        )
    )
    status = when(copy_line.isNull(), "no_copy").when(end_line.isNull(), "cut_off")
    return counts_df.withColumn(
        "status", status.when(col("data_lines") == 0, "empty").otherwise("ok")
    )
