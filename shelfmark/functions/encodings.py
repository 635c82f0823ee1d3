"""Detect and repair text encoding errors."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    encode,
    length,
    octet_length,
    translate,
    try_validate_utf8,
    when,
)

from shelfmark.functions import ColumnOrName, as_column

REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"

# Matches the first two UTF-8 bytes of accented Latin letters and typographic punctuation when decoded as Windows-1252.
MOJIBAKE_PATTERN = r"[\xc2\xc3][\x80-\xbf]|\xe2\x{20ac}"

# Windows-1252 differs from Latin-1 only in these bytes, which it maps to printable characters instead of control codes.
_WINDOWS_1252_BYTES = {
    printed: chr(byte)
    for byte in range(0x80, 0xA0)
    if (printed := bytes([byte]).decode("cp1252", "ignore"))
}


def is_ascii(text: ColumnOrName) -> Column:
    return octet_length(text) == length(text)


def detect_encoding(text: ColumnOrName) -> Column:
    """Classify text as ``ascii``, ``replacement`` (characters were lost), ``mojibake`` or ``utf-8``.

    Returns null for null or empty input.
    """
    text = as_column(text)
    label = (
        when(is_ascii(text), "ascii")
        .when(text.contains(REPLACEMENT_CHARACTER), "replacement")
        .when(text.rlike(MOJIBAKE_PATTERN), "mojibake")
        .otherwise("utf-8")
    )
    return when(text != "", label)


def encode_windows_1252(text: ColumnOrName) -> Column:
    """Encode text as Windows-1252 bytes, returning null if it is pure ASCII or cannot be encoded.

    Control codes U+0080 to U+009F map to the byte with the same value, matching lenient decoders.
    """
    text = as_column(text)
    printable_chars = "".join(_WINDOWS_1252_BYTES)
    control_chars = "".join(_WINDOWS_1252_BYTES.values())
    latin_1_text = (
        when(is_ascii(text), None)
        .when(text.rlike(r"^[\x00-\xff]*\z"), text)
        .when(
            text.rlike(rf"^[\x00-\xff{printable_chars}]*\z"),
            translate(text, printable_chars, control_chars),
        )
    )
    return encode(latin_1_text, "ISO-8859-1")


def repaired_mojibake(text: ColumnOrName) -> Column:
    """Recover UTF-8 text that was incorrectly decoded as Windows-1252, returning null for any other input.

    Only one layer of incorrect decoding is reversed, even if the result is still mojibake.
    """
    return try_validate_utf8(encode_windows_1252(text).cast("string"))
