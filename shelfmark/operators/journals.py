"""Journal name canonicalization, fuzzy matching and gaps in year coverage."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    floor,
    lead,
    levenshtein,
    lit,
    struct,
    substring,
    when,
)

from shelfmark.functions.dates import (
    FIRST_YEAR,
    LAST_YEAR,
    extract_year,
    is_in_year_range,
)
from shelfmark.functions.folding import normalize_text
from shelfmark.functions.missing import is_present
from shelfmark.functions.text import lower_case
from shelfmark.operators.joins import prepare_lookup_table, salted_join
from shelfmark.operators.publications import count_publications
from shelfmark.scratch import stash


def journal_spelling_groups(metadata: DataFrame) -> DataFrame:
    """Propose a ``canonical`` name for each journal spelling: the most frequent one with the same normalized form.

    Case, accents, spacing and punctuation are ignored. A name that normalizes to an empty string forms its own group.
    """
    counts = (
        metadata.filter(is_present("journal"))
        .groupBy("journal")
        .agg(count("*").alias("n"))
    )
    normalized_df = counts.withColumn("form", normalize_text("journal"))
    group_key = when(col("form") == "", concat(lit(" "), "journal")).otherwise(
        col("form")
    )
    spellings = stash(normalized_df.withColumn("form", group_key))
    groups = spellings.groupBy("form").agg(
        F.min(struct(-col("n"), "journal"))["journal"].alias("canonical"),
        F.sum("n").alias("group_rows"),
    )
    return salted_join(spellings, groups, "form").drop("form")


def _segment_key(length: Column, num_segments: int, shift: Column | int) -> Column:
    """Build the join key for segment ``part`` of ``folded``, split as a name of ``length`` and offset by ``shift``."""
    index = col("part")
    start = floor(length * index / num_segments)
    end = floor(length * (index + 1) / num_segments)
    segment = substring(
        "folded", (start + 1 + shift).cast("int"), (end - start).cast("int")
    )
    return concat_ws(":", length, index, segment).alias("segment")


def external_journal_matches(
    metadata: DataFrame, external: DataFrame, max_distance: int = 3
) -> DataFrame:
    """Match each external journal name to every spelling within ``max_distance`` edits, ignoring case.

    An unmatched name gets one row of nulls. Each external name is split into ``max_distance + 1`` segments, so a
    match must contain at least one segment unchanged at a nearby offset (Li, Deng, Wang and Feng, 2011).
    Levenshtein distance is only computed for the candidate pairs from an equi-join on those segments.
    """
    num_segments = max_distance + 1
    segment_index = explode(lit(list(range(num_segments)))).alias("part")
    length = F.length("folded")

    names = external.select(col("journal").alias("external_journal")).distinct()
    external_segments = names.select(
        "*", lower_case("external_journal").alias("folded"), segment_index
    ).select(
        "external_journal",
        col("folded").alias("external_folded"),
        _segment_key(length, num_segments, 0),
    )

    # Edits before a segment shift it, and edits after it must account for the remaining length difference.
    offsets = range(-max_distance, max_distance + 1)
    alignments = [
        (delta, shift)
        for delta in offsets
        for shift in offsets
        if abs(shift) + abs(delta - shift) <= max_distance
    ]
    alignment = expr(
        f"inline(array({', '.join(f'({delta}, {shift})' for delta, shift in alignments)}))"
    )
    corpus_segments = (
        count_publications(metadata.filter(is_present("journal")), "journal")
        .withColumn("folded", lower_case("journal"))
        .select("*", segment_index)
        .select("*", alignment.alias("longer", "shift"))
        .select(
            "journal",
            "publications",
            "folded",
            _segment_key(length - col("longer"), num_segments, col("shift")),
        )
    )

    matches = (
        corpus_segments.join(prepare_lookup_table(external_segments), "segment")
        .withColumn("distance", levenshtein("folded", "external_folded", max_distance))
        .filter(col("distance") >= 0)
        .select("external_journal", "journal", "distance", "publications")
        .distinct()
    )
    return names.join(matches, "external_journal", "left")


def journal_year_gaps(
    metadata: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Find the ranges of missing years between each journal's first and last covered year.

    Each window partition has one row per year, so a few hundred rows at most.
    """
    valid_df = metadata.filter(
        is_present("journal") & is_in_year_range("pub_date", first_year, last_year)
    )
    journal_years = valid_df.select("journal", extract_year().alias("year")).distinct()
    next_year = lead("year").over(Window.partitionBy("journal").orderBy("year"))
    gaps = journal_years.select(
        "journal",
        (col("year") + 1).alias("first_year"),
        (next_year - 1).alias("last_year"),
    )
    return gaps.withColumn("years", expr("last_year - first_year + 1")).filter(
        col("years") > 0
    )
