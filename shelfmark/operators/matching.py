"""Exact and literal substring matching of a list of entries against a large table.

A short list is inlined into the query plan, so matching needs no join. A long list is matched with an equi-join on
entry prefixes. Both strategies avoid a cross join between rows and entries.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    contains,
    explode,
    expr,
    format_string,
    isnotnull,
    left,
    length,
    lit,
    regexp_extract_all,
    sha2,
    startswith,
    when,
)

from shelfmark import settings
from shelfmark.functions import ColumnOrName, as_column
from shelfmark.operators.joins import semi_join, prepare_lookup_table

_MAX_INLINE_ENTRY_LENGTH = 1000


def _collect_inline_entries(entries: DataFrame) -> list[str] | None:
    """Collect the distinct ``entry`` values, or return None if they are too many or too long to inline in a plan."""
    max_entries = settings.INLINE_ENTRIES.of(entries.sparkSession)
    short_entry = when(length("entry") <= _MAX_INLINE_ENTRY_LENGTH, col("entry"))
    values = [
        row[0]
        for row in entries.filter(isnotnull("entry"))
        .select(short_entry)
        .take(max_entries + 1)
    ]
    return None if len(values) > max_entries or None in values else sorted(set(values))


def _find_contained_entries(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the distinct (_digest, entry) pairs where the text with that digest contains the entry.

    An entry's join key (``anchor``) is its longest prefix whose length is a power of two. For each such length, a
    window twice as long slides over the text. Windows are joined on their prefix, then checked against the full entry.
    """
    entries = entries.filter(isnotnull("entry")).distinct()
    prefix_len = expr("if(entry = '', 0, shiftleft(1, length(bin(length(entry))) - 1))")
    prefixes = entries.select(
        "entry", prefix_len.alias("width"), left("entry", prefix_len).alias("anchor")
    )
    prefix_lengths = [
        row.width for row in prefixes.select("width").distinct().collect()
    ]

    window_pattern = format_string("(?s)(?=(.{0,%d}))", 2 * col("width"))
    windows = (
        texts.select("_digest", "_text")
        .distinct()
        .withColumn("width", explode(lit(prefix_lengths).cast("array<int>")))
        .withColumn(
            "window",
            explode(array_distinct(regexp_extract_all("_text", window_pattern))),
        )
        .select("_digest", "window", left("window", "width").alias("anchor"))
    )
    matches = windows.join(
        prepare_lookup_table(prefixes.drop("width")), "anchor"
    ).filter(startswith("window", "entry"))
    return matches.select("_digest", "entry").distinct()


def _substring_join(
    df: DataFrame, text: ColumnOrName, entries: DataFrame, how: str
) -> DataFrame:
    texts = df.withColumn("_text", as_column(text))
    inline_entries = _collect_inline_entries(entries)
    if inline_entries is None:
        texts = texts.withColumn("_digest", sha2("_text", 256))
        return texts.join(
            prepare_lookup_table(_find_contained_entries(texts, entries)),
            "_digest",
            how,
        ).drop("_text", "_digest")

    match_exprs = [
        when(contains("_text", entry), entry) for entry in map(lit, inline_entries)
    ] or [lit(None).cast("string")]
    if how == "left_semi":
        match_exprs = [coalesce(*match_exprs)]
    matches = (
        texts.withColumn("entry", explode(array(*match_exprs)))
        .filter(isnotnull("entry"))
        .drop("_text")
    )
    return matches.drop("entry") if how == "left_semi" else matches


def filter_equals_any(df: DataFrame, column: str, entries: DataFrame) -> DataFrame:
    """Return rows whose ``column`` equals any ``entry`` in ``entries``. A short list is pushed down to the scan."""
    inline_entries = _collect_inline_entries(entries)
    if inline_entries is None:
        return semi_join(
            df, entries.select(col("entry").alias(column)).dropna(), column
        )
    return df.filter(col(column).isin(inline_entries))


def filter_contains_any(
    df: DataFrame, text: ColumnOrName, entries: DataFrame
) -> DataFrame:
    """Return rows whose ``text`` contains any ``entry`` in ``entries``. Multiple matches don't duplicate a row."""
    return _substring_join(df, text, entries, "left_semi")


def join_contained_entries(
    df: DataFrame, text: ColumnOrName, entries: DataFrame
) -> DataFrame:
    """Return each row once per distinct entry that its ``text`` contains, with the match in an ``entry`` column."""
    return _substring_join(df, text, entries, "inner")
