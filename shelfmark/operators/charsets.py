"""Detect the character set that each text value was encoded in before ingestion.

Stored text is always UTF-8, so its bytes don't reveal the source encoding. However, a loader that doesn't know the
character set decodes bytes as Windows-1252, which is reversible. The recovered bytes are either valid UTF-8, or are
scored against each single-byte code page by how plausible their byte bigrams are in real words.
"""

import unicodedata
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    is_valid_utf8,
    lit,
    when,
)
from pyspark.sql.types import StringType

from shelfmark.functions import prevent_inlining
from shelfmark.functions.encodings import (
    REPLACEMENT_CHARACTER,
    is_ascii,
    encode_windows_1252,
)
from shelfmark.functions.ratios import share_of_total
from shelfmark.schemas import TEXT_COLUMNS

WESTERN_CODE_PAGE = "windows-1252"

# Detectable code pages, mapped to the most frequent non-ASCII letters of the languages that use them.
CODE_PAGES = {
    WESTERN_CODE_PAGE: "éèàáíóúñçãäöüßøå",
    "windows-1250": "łśżęąćčřěšžáíéő",
    "windows-1254": "ışğçöü",
    "windows-1251": "оеаинтсрвл",
    "koi8-r": "оеаинтсрвл",
    "windows-1253": "αοιετσνηςρ",
}

# Cyrillic and Greek vowels, which tend to alternate with consonants in real words.
_NON_LATIN_VOWELS = "аеёиоуыэюяαεηιουωάέήίόύώ"

# Most of the corpus is Western, so another code page must outscore Windows-1252 by more than this margin.
_WESTERN_SCORE_BONUS = 5


def _build_byte_pair_scores(code_page: str) -> np.ndarray:
    """Build a score matrix indexed by [previous byte, byte]. ASCII pairs are the same in all code pages and score 0."""
    characters = bytes(range(256)).decode(code_page, "replace")
    category = np.array([unicodedata.category(character) for character in characters])
    is_non_ascii = np.arange(256) > 127
    is_lower = category == "Ll"
    is_upper = category == "Lu"
    is_letter = is_lower | is_upper
    is_latin = is_letter & [
        unicodedata.name(character, "").startswith("LATIN") for character in characters
    ]
    is_non_latin = is_letter & ~is_latin
    is_accented = is_latin & is_non_ascii
    is_common = np.array(
        [character.lower() in CODE_PAGES[code_page] for character in characters]
    )
    is_vowel = np.array(
        [character.lower() in _NON_LATIN_VOWELS for character in characters]
    )
    is_undefined = is_non_ascii & (
        (category == "Cc")
        | [character == REPLACEMENT_CHARACTER for character in characters]
    )
    is_symbol = is_non_ascii & ~is_letter & ~np.isin(category, ("Pd", "Pi", "Pf", "Zs"))

    scores = np.tile(
        (is_letter & is_non_ascii) + 2 * is_common - is_symbol - 20 * is_undefined,
        (256, 1),
    )
    scores += 2 * np.outer(is_non_latin, is_non_latin) - 2 * np.outer(
        is_accented, is_accented
    )
    scores += 3 * (
        np.outer(is_vowel, is_non_latin & ~is_vowel)
        | np.outer(is_non_latin & ~is_vowel, is_vowel)
    )
    scores -= 4 * (np.outer(is_non_latin, is_latin) | np.outer(is_latin, is_non_latin))
    scores -= 3 * (np.outer(is_lower, is_upper) | np.outer(is_symbol, is_letter))
    return (scores * (is_non_ascii[:, None] | is_non_ascii)).astype(np.int8)


def _detect_code_page(raw_bytes: Column) -> Column:
    names = list(CODE_PAGES)
    score_tables = [_build_byte_pair_scores(name) for name in names]
    score_bonus = np.array(
        [[_WESTERN_SCORE_BONUS * (name == WESTERN_CODE_PAGE)] for name in names]
    )

    @arrow_udf(StringType())
    def predict_code_page(values: pa.Array) -> pa.Array:
        _, offsets_buffer, data_buffer = (
            values.fill_null(b"").cast(pa.large_binary()).buffers()
        )
        offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
            : len(values) + 1
        ]
        current = np.frombuffer(data_buffer or b"", np.uint8)
        previous = np.concatenate(([ord(" ")], current))
        previous[offsets] = ord(" ")
        scores = [
            np.diff(
                np.concatenate(([0], table[previous[:-1], current].cumsum()))[offsets]
            )
            for table in score_tables
        ]
        null_mask = values.is_null().to_numpy(zero_copy_only=False)
        return pa.array(names).take(
            pa.array(np.argmax(scores + score_bonus, axis=0), mask=null_mask)
        )

    return predict_code_page(raw_bytes)


def detect_charsets(
    metadata: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Return one row per non-empty ``value``, with its ``charset`` and a ``misread`` flag for incorrect decoding.

    The label is the likely source encoding, not the storage encoding. Correctly decoded accented text that fits the
    Western code page is labelled ``windows-1252`` and not misread; ``label_encodings``, which inspects the stored
    bytes, labels the same text ``utf-8``. The label is ``unknown`` if the loader substituted replacement characters,
    since the original bytes can't be recovered.
    """
    value, source = col("value"), col("source")
    values_df = metadata.unpivot("dkey", list(columns), "column_name", "value").filter(
        value != ""
    )
    recovered_bytes = when(is_valid_utf8(value), encode_windows_1252(value)).otherwise(
        value.cast("binary")
    )
    values_df = values_df.withColumn("source", prevent_inlining(recovered_bytes))
    code_page = _detect_code_page(when(~is_valid_utf8(source.cast("string")), source))
    charset = (
        when(source.isNotNull(), coalesce(code_page, lit("utf-8")))
        .when(is_ascii(value), "ascii")
        .when(value.contains(REPLACEMENT_CHARACTER), "unknown")
        .otherwise("utf-8")
    )
    is_misread = when(
        source.isNotNull(), col("charset") != WESTERN_CODE_PAGE
    ).otherwise(col("charset") == "unknown")
    return (
        values_df.withColumn("charset", charset)
        .withColumn("misread", is_misread)
        .drop("source")
    )


def charset_counts(
    metadata: DataFrame, columns: Sequence[str] = TEXT_COLUMNS
) -> DataFrame:
    """Count values by column, detected charset and ``misread`` flag, with their ``proportion`` within the column."""
    detected_df = detect_charsets(metadata, columns)
    counts_df = detected_df.groupBy("column_name", "charset", "misread").agg(
        count("*").alias("n")
    )
    return counts_df.withColumn("proportion", share_of_total("n", by=["column_name"]))
