"""Key phrase analysis by document, year and journal. A phrase counts once per document."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    lit,
    log,
)

from shelfmark.functions.dates import LAST_YEAR
from shelfmark.functions.ratios import ratio
from shelfmark.operators.documents import (
    document_journals,
    document_phrases,
    document_years,
    phrase_rows,
)
from shelfmark.operators.joins import Salting, salted_join
from shelfmark.operators.pairs import (
    document_sizes,
    frequent_pairs,
    build_journal_pairs,
)
from shelfmark.operators.ranking import top_per_group
from shelfmark.scratch import self_contained, stash


def document_leading_keywords(keywords: DataFrame, n: int = 5) -> DataFrame:
    """Return each document's ``n`` most relevant phrases: those with the lowest non-negative score."""
    scored_phrases = phrase_rows(keywords).filter(col("keyword_score") >= 0)
    best_scores = scored_phrases.groupBy("dkey", "phrase").agg(
        F.min("keyword_score").alias("best_score")
    )
    return top_per_group(best_scores, "dkey", ["best_score", "phrase"], n).select(
        "dkey", "place", "phrase", "best_score"
    )


def keyword_year_trends(
    keywords: DataFrame, metadata: DataFrame, n: int = 10, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return each year's top ``n`` phrases by document count, with their share of that year's documents."""
    years = document_years(metadata, last_year).dropna()
    phrase_years = salted_join(
        document_phrases(keywords), years, "dkey", probe=keywords
    )
    counts = phrase_years.groupBy("year", "phrase").agg(count("*").alias("documents"))
    totals = (
        years.join(phrase_rows(keywords).select("dkey").distinct(), "dkey")
        .groupBy("year")
        .count()
    )
    # The totals are safe to broadcast: there are at most a few hundred valid years.
    top_phrases = top_per_group(counts, "year", [desc("documents"), "phrase"], n).join(
        broadcast(totals), "year"
    )
    return top_phrases.select(
        "year",
        "place",
        "phrase",
        "documents",
        ratio("documents", "count").alias("share"),
    )


def emerging_keywords(
    keywords: DataFrame,
    metadata: DataFrame,
    earlier: tuple[int, int] = (2014, 2017),
    later: tuple[int, int] = (2018, 2021),
    n: int = 100,
) -> DataFrame:
    """Return the top ``n`` phrases by document count growth between two year ranges, using add-one smoothing."""
    in_earlier = col("year").between(*earlier)
    in_later = col("year").between(*later)
    years = document_years(metadata, max(*earlier, *later)).filter(
        in_earlier | in_later
    )
    counts = (
        salted_join(document_phrases(keywords), years, "dkey", probe=keywords)
        .groupBy("phrase")
        .agg(count_if(in_earlier).alias("earlier"), count_if(in_later).alias("later"))
    )
    growth_rates = counts.filter("later > earlier").withColumn(
        "growth", ratio(col("later") + 1, col("earlier") + 1)
    )
    return growth_rates.orderBy(desc("growth"), "phrase").limit(n)


@self_contained
def journal_signature_keywords(
    keywords: DataFrame, metadata: DataFrame, n: int = 10
) -> DataFrame:
    """Return each journal's ``n`` most distinctive phrases, ranked by TF-IDF.

    A phrase's ``weight`` is its ``documents`` count in the journal times the log of its inverse journal frequency.
    """
    doc_salting = Salting.measure(keywords, "dkey")
    phrases = document_phrases(keywords)
    partitioned_phrases = document_phrases(keywords, doc_salting)
    pairs = build_journal_pairs(
        document_journals(metadata),
        phrases,
        "journal",
        "phrase",
        doc_salting,
        partitioned_phrases,
    )
    explicit_pairs = stash(pairs.listed)

    candidates = explicit_pairs.drop("in_deferred")
    partial_counts = explicit_pairs.filter(~col("in_deferred")).select(
        "phrase", lit(1).alias("count")
    )
    journals = explicit_pairs.select("journal")
    if pairs.deferred is not None:
        deferred_counts = salted_join(
            pairs.wide_targets, pairs.deferred.groupBy("dkey").count(), "dkey"
        )
        partial_counts = partial_counts.union(deferred_counts.select("phrase", "count"))
        journals = journals.union(pairs.deferred.select("journal"))
    journal_frequencies = partial_counts.groupBy("phrase").agg(
        F.sum("count").alias("journals")
    )

    if pairs.deferred is not None:
        # Of a journal's phrases that come only from its deferred document, only the rarest can rank in its top n.
        rarest_phrases = top_per_group(
            salted_join(deferred_counts, journal_frequencies, "phrase"),
            "dkey",
            ["journals", "phrase"],
            n,
        )
        implicit_pairs = salted_join(pairs.deferred, rarest_phrases, "dkey")
        implicit_pairs = implicit_pairs.join(
            explicit_pairs.filter("in_deferred"), ["journal", "phrase"], "left_anti"
        )
        candidates = candidates.union(
            implicit_pairs.select("journal", "phrase", lit(1))
        )

    num_journals = journals.agg(count_distinct("journal")).scalar()
    tf_idf = col("documents") * log(ratio(num_journals, "journals"))
    weighted_phrases = salted_join(
        candidates, journal_frequencies, "phrase", probe=explicit_pairs
    ).withColumn("weight", tf_idf)
    top_phrases = top_per_group(
        weighted_phrases, "journal", [desc("weight"), "phrase"], n
    )
    return top_phrases.select("journal", "phrase", "documents", "journals", "weight")


@self_contained
def keyword_cooccurrence(keywords: DataFrame, min_documents: int = 3) -> DataFrame:
    """Return phrase pairs sharing at least ``min_documents`` documents. A ``lift`` of 1 indicates independence."""
    phrases = stash(document_phrases(keywords))
    sizes = stash(document_sizes(phrases))
    num_documents = sizes.agg(count("*")).scalar()
    lift = ratio(
        col("documents").cast("double") * num_documents,
        expr("double(documents_a) * documents_b"),
    )
    pairs = frequent_pairs(phrases, "phrase", min_documents, sizes)
    return pairs.select("phrase_a", "phrase_b", "documents", lift.alias("lift"))
