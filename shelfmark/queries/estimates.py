"""Queries for approximate aggregates and model predictions."""

from pyspark.sql import DataFrame, SparkSession

from shelfmark.functions.dates import LAST_YEAR
from shelfmark.operators import estimates
from shelfmark.plans import enrichment
from shelfmark.plans.warehouse import Warehouse
from shelfmark.sources.collection import Collection


def approx_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of keys, DOIs, titles, journals and phrases."""
    collection = Collection(spark, data_dir)
    metadata_counts = estimates.approx_distinct_values(
        collection.metadata, "pub_metadata", ["dkey", "doi", "title", "journal"]
    )
    keyword_counts = estimates.approx_distinct_values(
        collection.keywords, "pub_keywords", ["dkey", "keywords", "keywords_lc"]
    )
    return metadata_counts.union(keyword_counts)


def approx_journal_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct author counts per journal and year, per journal and overall."""
    return estimates.approx_journal_authors(Collection(spark, data_dir).metadata)


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate score percentiles for each phrase length."""
    return estimates.approx_score_quantiles(Collection(spark, data_dir).keywords)


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return phrases that account for at least 0.1% of keyword rows, with approximate counts."""
    return estimates.approx_frequent_keywords(Collection(spark, data_dir).keywords)


def source_type_classifier(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Classify documents as articles, chapters or conference papers using a model trained on manual labels."""
    collection = Collection(spark, data_dir)
    warehouse = Warehouse.at(spark, output_folder)
    return enrichment.suggest_source_types(
        collection.metadata, collection.source_labels, warehouse
    )


def missing_journal_prediction(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Predict missing journals using a model trained on documents with a known journal."""
    collection = Collection(spark, data_dir)
    warehouse = Warehouse.at(spark, output_folder)
    return enrichment.suggest_journals(
        collection.metadata, collection.keywords, warehouse
    )


def missing_year_estimate(
    spark: SparkSession,
    data_dir: str,
    output_folder: str | None = None,
    as_of_year: int = LAST_YEAR,
) -> DataFrame:
    """Predict the year of documents without a valid date using a model trained on dated documents."""
    collection = Collection(spark, data_dir)
    warehouse = Warehouse.at(spark, output_folder)
    return enrichment.suggest_years(
        collection.metadata, collection.keywords, warehouse, as_of_year
    )


def keyword_topics(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Group documents into up to 20 topics based on their key phrases."""
    return enrichment.store_topics(
        Collection(spark, data_dir).keywords, Warehouse.at(spark, output_folder)
    )
