"""Parse author names and normalize honorifics, case, accents, mojibake and "Family, Given" ordering."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    isnull,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring,
    try_element_at,
    when,
)

from shelfmark.functions import prevent_inlining
from shelfmark.functions.encodings import repaired_mojibake
from shelfmark.functions.folding import normalize_text
from shelfmark.operators.joins import prepare_lookup_table
from shelfmark.scratch import stash

SUFFIXES = ("jr", "sr", "ii", "iii", "iv")

_SUFFIX_PATTERN = rf"(?i),?\s+({'|'.join(SUFFIXES)})\.?(?=,|\s|$)"
# An author entry may contain multiple names: "A and B", "Family, A., Family, B." or three or more full names.
_NAME_SEPARATOR_PATTERN = r"\s+(?:and|&)\s+|(?<=\.),\s+"
_FULL_NAME_LIST_PATTERN = r"^(?:[^\s,]+\s[^,]+,\s){2}"
_HONORIFIC_OR_ET_AL_PATTERN = (
    r"(?i)^(?:(?:dr|prof|mr|mrs|ms)\.?\s+){1,3}|,?\s+et\s+al\.?$"
)
_FAMILY_NAME_FIRST_PATTERN = r"^([^,]+),\s*([^,]+)$"


def _split_name_parts(authors: DataFrame) -> DataFrame:
    entry = regexp_replace("author", _SUFFIX_PATTERN, " $1")
    delimited = when(
        entry.rlike(_FULL_NAME_LIST_PATTERN), replace(entry, lit(","), lit(" &"))
    ).otherwise(entry)
    entries = (
        authors.select("author")
        .distinct()
        .withColumn("names", split(delimited, _NAME_SEPARATOR_PATTERN))
    )
    names = entries.select(
        "author", (size("names") == 1).alias("alone"), explode("names").alias("written")
    )
    cleaned = regexp_replace(
        coalesce(repaired_mojibake("written"), "written"),
        _HONORIFIC_OR_ET_AL_PATTERN,
        "",
    )
    names = names.withColumn(
        "written",
        prevent_inlining(regexp_replace(cleaned, _FAMILY_NAME_FIRST_PATTERN, "$2 $1")),
    )

    normalized = normalize_text(
        regexp_replace("written", r"[.\p{IsWhite_Space}]+", " "), keep_spaces=True
    )
    names = names.withColumn(
        "words", prevent_inlining(regexp_extract_all(normalized, lit("[^ ]+"), 0))
    )
    trailing_words = F.slice("words", 2, size("words"))
    non_suffix_words = F.filter(trailing_words, lambda word: ~word.isin(*SUFFIXES))
    middle = array_join(
        F.slice(non_suffix_words, 1, greatest(size(non_suffix_words) - 1, lit(0))), " "
    )
    return names.select(
        "author",
        "alone",
        "written",
        coalesce(get("words", 0), "author").alias("given"),
        nullif(middle, lit("")).alias("middle"),
        try_element_at(non_suffix_words, lit(-1)).alias("family"),
        array_max(array_except(trailing_words, non_suffix_words)).alias("suffix"),
    )


def _find_ambiguous_groups(
    parts: DataFrame, group_col: str, part_col: str
) -> DataFrame:
    """Return the groups with more than one distinct non-null value in ``part_col``."""
    is_ambiguous = (F.min(part_col) != F.max(part_col)).alias(f"{part_col}_matters")
    return prepare_lookup_table(
        parts.dropna(subset=part_col)
        .groupBy(group_col)
        .agg(is_ambiguous)
        .filter(f"{part_col}_matters")
    )


def parse_names(authors: DataFrame) -> DataFrame:
    """Parse each distinct ``author`` entry into names, each with its ``written`` form and three normalized forms.

    ``short_name`` is the initial and family name, and ``base_name`` is the given and family name. ``name`` adds the
    ``middle`` names and ``suffix`` where the dataset has conflicting values, so conflicting variants stay distinct.
    ``alone`` is true if the entry contains only one name.
    """
    initial = when(isnull("family"), col("given")).otherwise(substring("given", 1, 1))
    name_forms = {
        "short_name": concat_ws(" ", initial, "family"),
        "base_name": concat_ws(" ", "given", "family"),
    }
    parts = stash(_split_name_parts(authors).withColumns(name_forms))
    flagged = parts.join(
        _find_ambiguous_groups(parts, "base_name", "middle"), "base_name", "left"
    )
    flagged = flagged.join(
        _find_ambiguous_groups(parts, "short_name", "suffix"), "short_name", "left"
    )
    suffix = when(col("suffix_matters"), col("suffix"))
    name = concat_ws(
        " ", "given", when(col("middle_matters"), col("middle")), "family", suffix
    )
    return flagged.select(
        "author",
        "alone",
        "written",
        *name_forms,
        name.alias("name"),
        "middle",
        suffix.alias("suffix"),
    )


def has_full_given_name() -> Column:
    """Check whether a parsed name has a full given name rather than just an initial."""
    return col("base_name") != col("short_name")


def is_compatible_name(other: Column) -> Column:
    """Check whether a parsed name equals ``other`` or abbreviates it without conflict.

    ``other`` must be a name struct with the same short name.
    """
    middle_initials = regexp_replace(other["middle"], "(?<=[^ ])[^ ]+", "")
    middle_matches = isnull("middle") | col("middle").isin(
        other["middle"], middle_initials
    )
    suffix_matches = isnull("suffix") | (col("suffix") == other["suffix"])
    return other.isNotNull() & (
        (col("name") == other["name"])
        | (~has_full_given_name() & middle_matches & suffix_matches)
    )
