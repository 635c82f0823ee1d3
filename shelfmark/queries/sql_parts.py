"""Shared SQL fragments for the DuckDB query definitions."""

from pyspark.sql.types import DateType, DoubleType, StringType, StructType

PLACEHOLDER_LIST = "('', 'N/A', 'blank', '-1')"
NOT_PLACEHOLDER = f"NOT IN {PLACEHOLDER_LIST}"

RECORD_COLUMNS_SQL = "dkey, title, doi, author, pub_date, journal"
YEAR = "CASE WHEN regexp_matches(pub_date, '^[0-9]{4}') THEN CAST(left(pub_date, 4) AS INTEGER) END"

CLEAN = f"(SELECT dkey, title, doi, author, journal, pub_date, {YEAR} AS year FROM pub_metadata)"
RECENT = f"(SELECT DISTINCT {RECORD_COLUMNS_SQL}, year FROM {CLEAN} WHERE year BETWEEN 2003 AND 2023)"

AUTHOR_TOKENS = (
    "(SELECT dkey, unnest(string_split(author, ';')) AS piece FROM pub_metadata)"
)
DOCUMENT_AUTHORS = f"""(
    SELECT DISTINCT dkey, author FROM (SELECT dkey, trim(piece, ' ') AS author FROM {AUTHOR_TOKENS})
    WHERE dkey {NOT_PLACEHOLDER} AND author {NOT_PLACEHOLDER} AND author NOT IN ('...', '&NA')
)"""
DOCUMENT_PHRASES = f"""(
    SELECT DISTINCT dkey, keywords_lc AS phrase FROM pub_keywords WHERE dkey {NOT_PLACEHOLDER} AND keywords_lc {NOT_PLACEHOLDER}
)"""
DOCUMENT_JOURNALS = f"(SELECT DISTINCT dkey, journal FROM pub_metadata WHERE dkey {NOT_PLACEHOLDER} AND journal {NOT_PLACEHOLDER})"
DOCUMENT_YEARS = f"(SELECT dkey, min(year) AS year FROM {CLEAN} WHERE year BETWEEN 1600 AND 2023 GROUP BY dkey)"


def watched(entry_kind: str) -> str:
    return f"(SELECT DISTINCT entry FROM watch_list WHERE entry_kind = '{entry_kind}')"


def is_missing_sql(column: str) -> str:
    return f"({column} IS NULL OR {column} IN {PLACEHOLDER_LIST})"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def percent_where(condition: str, denominator: str = "count(*)") -> str:
    return f"100e0 * {count_where(condition)} / nullif({denominator}, 0)"


def rounded_percent(numerator: str, denominator: str) -> str:
    return f"round_even(1e4 * {numerator} / nullif({denominator}, 0), 0) / 100"


def lower(text: str) -> str:
    """Return SQL that lowercases ``text`` using full Unicode case mapping.

    DuckDB only maps single characters, so the dotted I and the final sigma need special handling.
    """
    final_sigma_pattern = r"([\p{Lu}\p{Ll}]\pM*)Σ(\pM*(?:[^\p{Lu}\p{Ll}\pM]|$))"
    final_sigma_sql = rf"regexp_replace({text}, '{final_sigma_pattern}', '\1ς\2', 'g')"
    return f"lower(replace({final_sigma_sql}, 'İ', 'i' || chr(775)))"


def dump_value(raw: str, data_type: object) -> str:
    """Return SQL that parses a dump field, yielding null for the null marker or an invalid value."""
    if isinstance(data_type, StringType):
        decoded = r"""CASE token WHEN '\\' THEN '\' WHEN '\t' THEN chr(9) WHEN '\n' THEN chr(10) WHEN '\r' THEN chr(13)
            WHEN '\b' THEN chr(8) WHEN '\f' THEN chr(12) WHEN '\v' THEN chr(11) ELSE token END"""
        tokens = rf"regexp_extract_all({raw}, '(?s)\\.?|[^\\]+')"
        return rf"""CASE WHEN {raw} = '' THEN '' WHEN {raw} != '\N'
            THEN array_to_string([{decoded} FOR token IN {tokens}], '') END"""
    if isinstance(data_type, DateType):
        is_valid = f"regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {raw} >= '0001'"
    elif isinstance(data_type, DoubleType):
        is_valid = rf"regexp_full_match({raw}, '-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?')"
        is_valid += f" AND isfinite(try_cast({raw} AS DOUBLE))"
    else:
        is_valid = f"regexp_full_match({raw}, '-?[0-9]+')"
    return (
        f"CASE WHEN {is_valid} THEN try_cast({raw} AS {data_type.simpleString()}) END"
    )


def validated_fields(source: str, schema: StructType) -> str:
    """Return a subquery that parses the ``fields`` list and adds ``reason`` and ``column_name`` for rejected rows."""
    raw_fields = {
        column.name: f"fields[{position}]" for position, column in enumerate(schema, 1)
    }
    values = ", ".join(
        f"{dump_value(raw_fields[column.name], column.dataType)} AS {column.name}"
        for column in schema
    )
    failure_cases = " ".join(
        rf"WHEN {name} IS NULL AND {field} != '\N' THEN '{name}'"
        for name, field in raw_fields.items()
    )
    return f"""(
        SELECT *, CASE WHEN field_count != {len(schema)} THEN NULL {failure_cases} END AS column_name,
            CASE WHEN field_count != {len(schema)} THEN 'field_count'
                WHEN column_name IS NOT NULL THEN 'bad_value' END AS reason
        FROM (SELECT *, CAST(len(fields) AS INTEGER) AS field_count, {values} FROM {source})
    )"""


def validated_lines(table: str, schema: StructType) -> str:
    split_sql = f"(SELECT *, string_split(line_text, chr(9)) AS fields FROM {table} WHERE contains(line_text, chr(9)))"
    return validated_fields(split_sql, schema)


def select_valid_records(table: str, schema: StructType, *source_cols: str) -> str:
    return f"SELECT {', '.join([*source_cols, *schema.names])} FROM {validated_lines(table, schema)} WHERE reason IS NULL"
