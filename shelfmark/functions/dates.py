"""Expressions for free-text publication dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    regexp_replace,
    substring,
    translate,
    try_element_at,
    when,
)

from shelfmark.functions import ColumnOrName, as_column

# Valid year range for the collection. Years outside it are typos or placeholders such as 0000 and 9999.
FIRST_YEAR = 1600
LAST_YEAR = 2023

OTHER_FORMAT = "other"

# Format labels by digit pattern, where 0 stands for any digit. The original rules keep reports comparable with
# earlier ones: they label a year and month as a full date, and recognise Y-M-D only after a tilde.
ORIGINAL_FORMATS = {
    "0000": "YYYY",
    "0000-0": "YYYY-M",
    "0000-00": "YYYY-MM-DD",
    "0000-00-00": "YYYY-MM-DD",
    "0000-0-00": "YYYY-M-DD",
    "0000-00-0": "YYYY-MM-D",
}
CORRECTED_FORMATS = {**ORIGINAL_FORMATS, "0000-00": "YYYY-MM", "0000-0-0": "YYYY-M-D"}
TILDE_DATE_PATTERN = "~0000-0-0"


def extract_year(date: ColumnOrName = "pub_date", trim: bool = False) -> Column:
    """Parse the first four characters as a year if all are ASCII digits, else return null. There is no range check.

    With ``trim``, leading whitespace is removed first.
    """
    prefix = substring(regexp_replace(date, r"^\s+", "") if trim else date, 1, 4)
    return when(prefix.rlike("^[0-9]{4}"), prefix.try_cast("int"))


def extract_valid_year(
    date: ColumnOrName = "pub_date", first: int = FIRST_YEAR, last: int = LAST_YEAR
) -> Column:
    """Return the year of a date if it is between ``first`` and ``last`` inclusive, else null."""
    return when(
        substring(date, 1, 4).between(f"{first:04}", f"{last:04}"), extract_year(date)
    )


def is_in_year_range(date: ColumnOrName, first: int, last: int) -> Column:
    """Check whether a date starts with a year between ``first`` and ``last`` inclusive.

    The bounds are compared with the raw string, so they are pushed down to the Parquet scan.
    """
    date = as_column(date)
    last_year_str = f"{min(last, 9999):04}"
    upper_bound = last_year_str[:3] + chr(ord(last_year_str[3]) + 1)
    return (
        (date >= f"{max(first, 0):04}") & (date < upper_bound) & date.rlike("^[0-9]{4}")
    )


def date_format_label(
    date: ColumnOrName = "pub_date", catch_all: bool = False, corrected: bool = False
) -> Column:
    """Return the format label of a date after trimming spaces, or ``other``. Months and days aren't validated.

    With ``catch_all``, any other string that starts with a year and a hyphen is labelled ``YYYY-X``.
    """
    digit_pattern = translate(F.trim(date), "123456789", "000000000")
    formats = CORRECTED_FORMATS if corrected else ORIGINAL_FORMATS
    labels = [
        try_element_at(
            create_map(*(lit(text) for pair in formats.items() for text in pair)),
            digit_pattern,
        )
    ]
    if not corrected:
        labels.append(when(digit_pattern.contains(TILDE_DATE_PATTERN), "YYYY-M-D"))
    if catch_all:
        labels.append(when(digit_pattern.startswith("0000-"), "YYYY-X"))
    return coalesce(*labels, lit(OTHER_FORMAT))


def to_iso_date(date: ColumnOrName = "pub_date") -> Column:
    """Normalise a date to its most precise valid form: ``yyyy-MM-dd``, ``yyyy-MM`` or ``yyyy``, else null."""
    trimmed = F.trim(date)
    full_date = trimmed.try_cast("date").cast("string")
    most_precise = coalesce(
        when(trimmed.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), full_date),
        when(trimmed.rlike(r"^[0-9]{4}-[0-9]{1,2}\z"), substring(full_date, 1, 7)),
        when(trimmed.rlike("^[0-9]{4}"), substring(trimmed, 1, 4)),
    )
    return when(~trimmed.startswith("0000"), most_precise)


def date_precision(iso_date: ColumnOrName) -> Column:
    """Return the precision of a ``to_iso_date`` result: ``day``, ``month``, ``year`` or ``none``."""
    length = F.length(iso_date)
    return (
        when(length == 10, "day")
        .when(length == 7, "month")
        .when(length == 4, "year")
        .otherwise("none")
    )
