"""Accent folding, the only text function here with no Spark built-in."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from shelfmark.functions import ColumnOrName
from shelfmark.functions.text import lower_case


def normalize_text(text: ColumnOrName, keep_spaces: bool = False) -> Column:
    """Lowercase the text, apply NFD normalisation and keep only letters, numbers and optionally spaces.

    This runs Arrow string kernels outside the JVM, so apply it to distinct values rather than to every row.
    """
    strip_pattern = r"[^\p{L}\p{N} ]+" if keep_spaces else r"[^\p{L}\p{N}]+"

    @arrow_udf(StringType())
    def normalize_batch(texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(
            pc.utf8_normalize(texts, "NFD"), strip_pattern, ""
        )

    return normalize_batch(lower_case(text))
