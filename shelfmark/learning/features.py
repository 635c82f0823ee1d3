"""Feature extraction and train/test splitting for the models.

Features are stored in long format, as rows of ``dkey`` and a 64-bit ``feature`` hash. This avoids collecting a huge
document's features in one place and removes the need to cap the vocabulary size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    concat_ws,
    create_map,
    explode,
    isnull,
    lit,
    log2,
    regexp_extract_all,
    split,
    substring,
    trim,
    when,
    xxhash64,
)

from shelfmark.functions.authors import author_count
from shelfmark.functions.missing import is_present, null_if_placeholder
from shelfmark.functions.text import lower_case
from shelfmark.operators.documents import phrase_rows
from shelfmark.operators.dois import DOI_COLUMNS

# Labelled documents whose key ends in one of these are held out for testing: a quarter of all hex keys.
TEST_SPLIT_SUFFIXES = ("0", "1", "2", "3")


def assign_train_test_split(documents: DataFrame) -> DataFrame:
    """Return each document's ``dkey``, ``role`` and ``label``. The role is ``unlabelled``, ``test`` or ``train``."""
    role = when(isnull("label"), "unlabelled").when(
        substring("dkey", -1, 1).isin(*TEST_SPLIT_SUFFIXES), "test"
    )
    return documents.select("dkey", role.otherwise("train").alias("role"), "label")


def training_labels(documents: DataFrame) -> DataFrame:
    """Return the labels of the training split, the only ones that a model may be trained on."""
    return documents.filter(col("role") == "train").select("dkey", "label")


def _extract_from_dois(pattern: str) -> Column:
    return regexp_extract_all(lower_case(concat_ws(" ", *DOI_COLUMNS)), lit(pattern), 0)


# Each extractor produces an array of strings per metadata row.
FEATURE_EXTRACTORS = {
    "title_word": lambda: regexp_extract_all(
        lower_case(null_if_placeholder("title")), lit(r"[\p{L}\p{M}]+|\p{Punct}+"), 0
    ),
    "doi_word": lambda: _extract_from_dois(r"\b[a-z]+\b"),
    "doi_stem": lambda: _extract_from_dois(r"10\.[0-9]+/[^0-9 ]*"),
    "author": lambda: split(trim(null_if_placeholder("author")), " *; *"),
    "journal": lambda: array(lower_case(null_if_placeholder("journal"))),
    "has_journal": lambda: array(is_present("journal").cast("string")),
    "has_isbn": lambda: array(is_present("isbn").cast("string")),
    "team_size": lambda: array(ceil(log2(author_count())).cast("string")),
    "file_size": lambda: array(ceil(log2("doc_size")).cast("string")),
}


def extract_metadata_features(metadata: DataFrame, *feature_types: str) -> DataFrame:
    """Apply the named ``FEATURE_EXTRACTORS`` to rows with a key. Return (dkey, trait, feature), not deduplicated."""
    values_by_type = create_map(
        *(
            column
            for name in feature_types
            for column in (lit(name), array_distinct(FEATURE_EXTRACTORS[name]()))
        )
    )
    feature_arrays = metadata.filter(is_present("dkey")).select(
        "dkey", explode(values_by_type).alias("trait", "texts")
    )
    feature_values = feature_arrays.select(
        "dkey", "trait", explode("texts").alias("text")
    ).filter(col("text") != "")
    return feature_values.select(
        "dkey", "trait", xxhash64("trait", "text").alias("feature")
    )


def extract_phrase_features(keywords: DataFrame) -> DataFrame:
    """Return hashed key phrases as features, with the same schema as ``extract_metadata_features``."""
    return phrase_rows(keywords).select(
        "dkey", lit("phrase").alias("trait"), xxhash64("phrase").alias("feature")
    )
