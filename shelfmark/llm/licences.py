"""Detect licence statements by Dice similarity to templates, using only DataFrame operations.

Each template is compared with a sliding window of the same word count that spans line and paragraph breaks, so
statements are detected regardless of position or wrapping. It is also compared with the full text and its paragraphs,
lines and sentences, which match better when words have been inserted or deleted.

Passages and templates are sets of word bigrams. To reach a Dice coefficient of t, each must share at least t / (2 - t)
of its bigrams with the other. This gives a size filter and a prefix filter: a passage must contain one of the
template's few longest bigrams, called anchors. Both filters prune templates without false negatives.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    exists,
    explode,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from shelfmark.llm.corpus import DOCUMENT_KEY, document_key_columns, join_null_safe
from shelfmark.llm.licence_templates import TEMPLATES

_WORD_PATTERN = r"[\p{L}\p{N}]+"
# Delimiter patterns for paragraphs, lines and sentences.
_SEGMENT_DELIMITERS = (r"\n\s*\n", "\n", r"\n|[.!?]\s")
_EPSILON = 1e-9


def _normalize_spelling(text_col: str) -> Column:
    """Lowercase the text and convert the British spelling of licence to the American one."""
    return replace(lower(text_col), lit("licenc"), lit("licens"))


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(_normalize_spelling(text_col), lit(_WORD_PATTERN), 0)


def _bigrams() -> Column:
    """Return the bigrams of the ``words`` column in order, including duplicates."""
    return expr(
        "transform(slice(words, 2, size(words)), (word, index) -> concat(words[index], ' ', word))"
    )


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]], min_overlap_ratio: float
) -> DataFrame:
    """Return one (licence, template, template_words, anchors, bigram) row per template anchor."""
    templates_json = json.dumps(
        [{"licence": licence, "wording": text} for licence, text in templates]
    )
    template_array = from_json(
        lit(templates_json), "array<struct<licence: string, wording: string>>"
    )
    tokenized = (
        spark.range(1, numPartitions=1)
        .select(inline(template_array))
        .withColumn("words", _tokenize("wording"))
    )
    bigram_sets = tokenized.select(
        "licence",
        array_distinct(_bigrams()).alias("template"),
        F.size("words").alias("template_words"),
    )
    longest_first = expr(
        "sort_array(transform(template, bigram -> struct(-length(bigram), bigram AS text))).text"
    )
    num_anchors = (
        F.size("template")
        - ceil(F.size("template") * min_overlap_ratio).cast("int")
        + 1
    )
    with_anchors = bigram_sets.withColumn(
        "anchors", F.slice(longest_first, 1, num_anchors)
    )
    return with_anchors.withColumn("bigram", explode("anchors"))


def _delimited_segments(max_bigrams: float) -> Column:
    """Return segments for the full text and each paragraph, line and sentence, with a null ``run`` if oversized."""

    def find_boundaries(delimiter: str) -> Column:
        inner_boundaries = transform(
            "gaps", lambda gap, index: when((gap != " ") & gap.rlike(delimiter), index)
        )
        return concat(
            array(lit(0)), array_compact(inner_boundaries), array(F.size("gaps") - 1)
        )

    def build_segment(start: Column, end: Column) -> Column:
        distinct_bigrams = array_distinct(
            F.slice("bigrams", start + 1, greatest(end - start - 1, lit(0)))
        )
        run = get(
            F.filter(
                array(distinct_bigrams), lambda bigrams: F.size(bigrams) <= max_bigrams
            ),
            0,
        )
        return struct(
            start.alias("start"),
            (end - start).alias("length"),
            lit(0).alias("hit"),
            run.alias("run"),
        )

    def split_at(boundaries: Column) -> Column:
        return transform(
            F.slice(boundaries, 2, F.size(boundaries)),
            lambda end, index: build_segment(boundaries[index], end),
        )

    text_bounds = array(lit(0), F.size("gaps") - 1)
    return flatten(
        transform(
            array(text_bounds, *map(find_boundaries, _SEGMENT_DELIMITERS)), split_at
        )
    )


def _anchor_windows(anchors: Sequence[str], radius: int) -> Column:
    """Return a segment around each anchor in the text, with ``radius`` bigrams on either side."""

    def build_window(position: Column) -> Column:
        start = greatest(position - radius, lit(0))
        return struct(
            start.alias("start"),
            lit(None).cast("int").alias("length"),
            (position - start).alias("hit"),
            F.slice("bigrams", start + 1, 2 * radius + 1).alias("run"),
        )

    anchor_positions = transform(
        "bigrams", lambda bigram, index: when(bigram.isin(anchors), index)
    )
    return transform(array_compact(anchor_positions), build_window)


def _extract_candidate_segments(
    docs: DataFrame, anchors: Sequence[str], radius: int, max_bigrams: float
) -> DataFrame:
    """Return candidate segments with their bigrams (``run``), word offset (``start``) and an anchor (``bigram``).

    A segment with a non-null ``length`` (in words) is a single passage. The others are windows around the anchor at
    index ``hit``. Texts that don't contain the longer word of any anchor are filtered out before segmentation.
    """
    keywords = sorted(
        {
            max(anchor.split(" "), key=lambda word: (len(word), word))
            for anchor in anchors
        }
    )
    candidate_docs = docs.filter(
        exists(_tokenize("text"), lambda word: word.isin(keywords))
    )
    gaps = split(_normalize_spelling("text"), _WORD_PATTERN)
    tokenized = candidate_docs.select(
        *document_key_columns(), _tokenize("text").alias("words"), gaps.alias("gaps")
    )
    segment_array = concat(
        _delimited_segments(max_bigrams), _anchor_windows(anchors, radius)
    )
    segments = tokenized.withColumn("bigrams", _bigrams()).select(
        *DOCUMENT_KEY, inline(segment_array)
    )
    segment_anchors = F.filter("run", lambda bigram: bigram.isin(anchors))
    join_keys = when(isnull("length"), expr("array(run[hit])")).otherwise(
        segment_anchors
    )
    return segments.withColumn("bigram", explode(join_keys))


def _extract_passages(candidates: DataFrame, min_overlap_ratio: float) -> DataFrame:
    """Expand each segment-template pair into passages with their ``bigrams`` and word range [``start``, ``end``).

    Each template-length passage is assigned to the first template anchor it contains, so it is scored only once.
    """
    with_length = candidates.withColumn(
        "length", expr("coalesce(length, least(template_words, size(run) + 1))")
    )
    with_earliest = with_length.withColumn(
        "earliest", expr("greatest(hit - length + 2, 0)")
    )
    overlap = expr(
        "size(array_intersect(slice(run, earliest + 1, hit + length - 1 - earliest), template))"
    )
    filtered = with_earliest.filter(overlap >= F.size("template") * min_overlap_ratio)
    filtered = filtered.withColumn(
        "behind", expr("reverse(slice(run, earliest + 1, hit - earliest))")
    )
    prev_anchor_distance = "array_min(transform(array_intersect(behind, anchors), anchor -> int(array_position(behind, anchor))))"
    offsets = f"""filter(
        sequence(coalesce(hit - {prev_anchor_distance} + 1, earliest), hit), shift -> shift <= greatest(size(run) - length + 1, 0)
    )"""
    return filtered.withColumn("shift", explode(expr(offsets))).selectExpr(
        *DOCUMENT_KEY,
        "licence",
        "template",
        "start + shift AS start",
        "start + shift + length AS end",
        "array_distinct(slice(run, shift + 1, length - 1)) AS bigrams",
    )


def _suppress_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Apply non-maximum suppression: drop a ``match`` if a better retained one covers more than half of its words."""

    def append_unless_suppressed(retained: Column, match: Column) -> Column:
        def suppresses_match(better: Column) -> Column:
            overlap = least(better["end"], match["end"]) - greatest(
                better["start"], match["start"]
            )
            return 2 * overlap > match["end"] - match["start"]

        return when(exists(retained, suppresses_match), retained).otherwise(
            concat(retained, array(match))
        )

    # Group overlapping intervals (gaps and islands). Only matches in the same group can suppress each other.
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    with_group_start = matches.withColumn("opens", prev_max_end <= col("start"))
    with_group_id = with_group_start.withColumn(
        "chain", count_if("opens").over(doc_window)
    )
    sort_key = expr(
        "struct(-dice AS lack, start - end AS brevity, licence, start, end)"
    )
    groups = with_group_id.groupBy(*DOCUMENT_KEY, "chain").agg(
        sort_array(collect_set(sort_key)).alias("rivals")
    )
    return groups.select(
        *DOCUMENT_KEY,
        explode(
            aggregate("rivals", F.slice("rivals", 1, 1), append_unless_suppressed)
        ).alias("match"),
    )


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return (doc_id, licence, dice, licences) for each row: the best match and a sorted list of all licences found.

    ``templates`` are (licence, template text) pairs. A passage matches if its Dice coefficient is at least
    ``threshold``. A match is dropped if a better retained match covers more than half of it. Matches are ranked by
    highest similarity, then longest span, then licence name. Rows with no match, including null or empty texts, get
    a null licence and dice and an empty list. Texts are never truncated. Rows with the same id and text, including
    null ids, get the same result. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie in (0, 1].")
    docs = docs.select("doc_id", "text")
    min_overlap_ratio = threshold / (2 - threshold) * (1 - _EPSILON)
    index = _build_template_index(docs.sparkSession, templates, min_overlap_ratio)
    passage_size = F.size("bigrams")
    template_size = F.size("template")
    max_sizes = (zeroifnull(F.max(size)) for size in (template_size, "template_words"))
    anchors, max_template_size, max_template_words = index.agg(
        collect_set("bigram"), *max_sizes
    ).first()

    # Broadcast the index: its size depends only on the templates, not on the corpus.
    candidates = _extract_candidate_segments(
        docs, anchors, max_template_words, max_template_size / min_overlap_ratio
    ).join(broadcast(index), "bigram")
    dice = (
        2
        * F.size(array_intersect("bigrams", "template"))
        / (passage_size + template_size)
    )
    matches = (
        _extract_passages(candidates, min_overlap_ratio)
        .withColumn("dice", dice)
        .filter(col("dice") >= threshold)
    )
    best_match = F.min(struct("match.lack", "match.licence")).alias("best")
    doc_licences = (
        _suppress_overlapping_matches(matches)
        .groupBy(*DOCUMENT_KEY)
        .agg(best_match, collect_set("match.licence").alias("all"))
    )
    return join_null_safe(
        docs.select(*document_key_columns()), doc_licences, DOCUMENT_KEY, "left"
    ).select(
        "doc_id",
        "best.licence",
        (-col("best.lack")).alias("dice"),
        coalesce(sort_array("all"), array()).alias("licences"),
    )
