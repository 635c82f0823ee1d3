"""Detection of potential duplicate publications by shared DOI."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    explode_outer,
    lit,
    regexp_extract_all,
    trim,
)

from shelfmark.functions.missing import is_present
from shelfmark.functions.text import lower_case
from shelfmark.operators.components import connected_components

DOI_COLUMNS = ("doi", "doc_doi", "meta_doi")


def _normalize_doi(doi: str) -> Column:
    """Return an array with the trimmed, lowercase DOI without ``doi:``; empty unless the result starts with ``10.``."""
    text = lower_case(trim(coalesce(doi, lit(""))))
    return regexp_extract_all(text, lit(r"(?s)^(?:doi:)?(10\..*)"))


def doi_duplicate_clusters(metadata: DataFrame) -> DataFrame:
    """Cluster documents transitively connected by shared DOIs, identifying each cluster by its smallest key."""
    dois = concat(*map(_normalize_doi, DOI_COLUMNS))
    edges = metadata.filter(is_present("dkey")).select(
        "dkey", explode_outer(dois).alias("doi")
    )
    return connected_components(edges, "doi", "dkey", name="cluster")
