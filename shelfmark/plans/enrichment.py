"""Train the enrichment models and write their predictions and evaluation metrics."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfmark.functions.dates import LAST_YEAR
from shelfmark.learning import classification, dating, topics
from shelfmark.plans.warehouse import Warehouse
from shelfmark.session import run_concurrently

log = logging.getLogger(__name__)


def _store_model_outputs(
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    name: str,
) -> DataFrame:
    """Write ``<name>_predictions`` (all documents), ``_suggestions`` (unlabelled documents) and ``_evaluation``."""
    stored = warehouse[f"{name}_predictions"].replace(predictions)
    suggestions = stored.filter(col("role") == "unlabelled").select(
        "dkey", col("predicted").alias(name)
    )
    metrics, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse[f"{name}_evaluation"].replace(evaluate(stored)).first(),
        lambda: warehouse[f"{name}_suggestions"].replace(suggestions),
    )
    log.info("%s on held-out documents: %s", name, metrics.asDict())
    return stored


def suggest_source_types(
    metadata: DataFrame, labels: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Classify every document as article, chapter or conference paper, and return the predictions."""
    predictions = classification.predict_source_types(metadata, labels)
    return _store_model_outputs(
        predictions, classification.accuracy_report, warehouse, "source_type"
    )


def suggest_journals(
    metadata: DataFrame, keywords: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Suggest a journal for documents that are missing one, and return the predictions for all documents."""
    predictions = classification.predict_journals(metadata, keywords)
    return _store_model_outputs(
        predictions, classification.accuracy_report, warehouse, "journal"
    )


def suggest_years(
    metadata: DataFrame,
    keywords: DataFrame,
    warehouse: Warehouse,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Suggest a year for documents that are missing one, and return the estimates for all documents."""
    return _store_model_outputs(
        dating.estimate_years(metadata, keywords, last_year),
        dating.error_report,
        warehouse,
        "year",
    )


def store_topics(
    keywords: DataFrame, warehouse: Warehouse, num_topics: int = 20
) -> DataFrame:
    """Write the document topic assignments and each topic's top phrases, and return the assignments."""
    assignments = warehouse["document_topics"].replace(
        topics.keyword_topics(keywords, num_topics)
    )
    warehouse["topic_phrases"].replace(topics.leading_phrases(keywords, assignments))
    return assignments
