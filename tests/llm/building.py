"""Builders for small test corpora. All texts are synthetic."""

import random
import string
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
VECTOR_SCHEMA = "vec_id long, embedding array<float>"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row size node line place text_hash removed value position ids score group".split()
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame from {doc_id: text} or (doc_id, text, ...) tuples, with extra columns to catch name collisions."""
    return with_conflicting_columns(
        make_df(
            spark, rows.items() if isinstance(rows, Mapping) else rows, DOCUMENT_SCHEMA
        )
    )


def make_vectors_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(make_df(spark, rows, VECTOR_SCHEMA))


def make_random_text(
    rng: random.Random, num_words: int, alphabet: str = string.ascii_lowercase + "éß"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = make_random_text(rng, 1)
    return " ".join(words)
