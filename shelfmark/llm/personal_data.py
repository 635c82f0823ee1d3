"""Detect personal data (PII) by bootstrapped contextual extraction, using only DataFrame operations.

Email addresses, IP addresses, card numbers and phone numbers are matched by regex and serve as seeds. The words around
each seed and every other candidate yield context patterns such as ``account number _``. Patterns and values form a
bipartite graph that is scored iteratively: a pattern's confidence comes from the distinct values it matches, and a
value's confidence is that of its best trusted pattern. Identifiers of unknown format are thus discovered when they
appear in the same contexts as known ones, and in turn provide support for further patterns.

Candidates are the known values, numbers written in groups, and ASCII tokens of any length with a digit, an underscore,
an at sign or an inner dot. Plain words are candidates only if known, to avoid false positives like ``contact support``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_position,
    array_union,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    explode,
    flatten,
    get,
    greatest,
    inline,
    inline_outer,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    try_element_at,
    when,
)

from shelfmark.llm.corpus import (
    DOCUMENT_KEY,
    document_key_columns,
    join_null_safe,
    ensure_parallelism,
)
from shelfmark.operators.joins import prepare_lookup_table
from shelfmark.scratch import self_contained, stash

DISCOVERED_KIND = "identifier"

# Lookbehinds and possessive quantifiers don't change the matches. They keep matching time linear and stack depth
# constant on long runs of characters.
_PII_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    DISCOVERED_KIND: (
        r"(?<![A-Za-z0-9_./@-])(?=[A-Za-z/-]*+(?:[0-9_@]|\.[A-Za-z0-9]))"
        r"@?_*+[A-Za-z0-9]++(?:(?:_++|[./@-])[A-Za-z0-9]++)*+"
    ),
    "grouped": r"[A-Z0-9](?<![A-Za-z0-9_./@-].)[A-Z0-9]*+(?<=[0-9])(?:\x20[0-9]++(?![_./@-]?[A-Za-z0-9]))++",
}
SEED_KINDS = ("email", "ip", "card", "phone")
KINDS = (*SEED_KINDS, DISCOVERED_KIND)

_OCTET = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CONTEXT_CHARS = 48
# A pattern is scored as if it matched this many extra unknown values, so a few chance matches can't make it trusted.
_RELIABILITY_SMOOTHING = 2
# Shorter values, such as 12, are ambiguous: each occurrence may mean something different.
_MIN_DISTINCTIVE_LENGTH = 6
_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"


@dataclass(frozen=True)
class BootstrapConfig:
    """The number of scoring ``rounds``, and the minimum confidence for a pattern to be trusted."""

    rounds: int = 3
    min_confidence: float = 0.7


def _passes_luhn(digits: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    terms = transform(regexp_extract_all(reverse(digits), lit("[0-9]"), 0), luhn_term)
    return aggregate(terms, lit(0), lambda total, value: total + value) % 10 == 0


def _is_valid(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]+", "")
    return (
        when(kind == "ip", value.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$"))
        .when(kind == "card", length(digits).between(16, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(8, 15))
        .when(kind == DISCOVERED_KIND, value.rlike("[0-9_.@]"))
        .otherwise(True)
    )


def _is_distinctive() -> Column:
    return length("value") >= _MIN_DISTINCTIVE_LENGTH


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from the word before a value, the two words before it, and both adjacent words on its line."""
    left = regexp_extract_all(
        lower(substring_index(before, "\n", -1)), lit(r"\p{L}+"), 0
    )
    right = regexp_extract_all(
        lower(substring_index(after, "\n", 1)), lit(r"\p{L}+"), 0
    )
    unigram_pattern = concat(try_element_at(left, lit(-1)), lit(" _"))
    space = lit(" ")
    bigram_pattern = concat(try_element_at(left, lit(-2)), space, unigram_pattern)
    return array_compact(
        array(
            unigram_pattern,
            bigram_pattern,
            concat(unigram_pattern, space, get(right, 0)),
        )
    )


def _extract_matches(
    kind: str, regex: Column, values: Column, search_key: Column
) -> Column:
    """Return the matches of one regex in ``text``, each with the preceding gap, from which its offset is derived.

    ``search_key`` identifies the regex that matched: either its name, or a known value prefixed with an equals sign.
    """

    def build_match_structs(parts: Column) -> Column:
        return transform(
            parts["values"],
            lambda value, index: struct(
                lit(kind).alias("kind"),
                search_key.alias("search"),
                index.alias("index"),
                value.alias("value"),
                length(parts["gaps"][index]).alias("gap"),
                F.right(parts["gaps"][index], lit(_CONTEXT_CHARS)).alias("before"),
                F.left(parts["gaps"][index + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    gaps = when(size(values) > 0, split("text", regex))
    return transform(
        array(struct(values.alias("values"), gaps.alias("gaps"))), build_match_structs
    )[0]


def _match_known_values(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Match ``known`` values of any format, searching only the texts that contain a value's longest word."""

    def tokenise(column: str) -> Column:
        return array_union(
            regexp_extract_all(column, lit(f"{_LETTER_OR_DIGIT}++"), 0), array(lit(""))
        )

    longest = array_max(
        transform(
            tokenise("value"), lambda word: struct(length(word), word.alias("word"))
        )
    )
    values_by_word = prepare_lookup_table(
        known.filter("value != ''")
        .select("value", longest["word"].alias("word"))
        .distinct()
    )
    texts = docs.select(*document_key_columns(), "text")
    word_matches = texts.select(
        *DOCUMENT_KEY, explode(tokenise("text")).alias("word")
    ).join(values_by_word, "word")
    candidates = prepare_lookup_table(
        word_matches.groupBy(*DOCUMENT_KEY).agg(collect_set("value").alias("sought"))
    )

    def match_value(value: Column) -> Column:
        escaped = regexp_replace(value, r"\p{Punct}", r"\\$0")
        regex = concat(
            lit(f"(?<!{_LETTER_OR_DIGIT})"), escaped, lit(f"(?!{_LETTER_OR_DIGIT})")
        )
        return _extract_matches(
            DISCOVERED_KIND,
            regex,
            regexp_extract_all("text", regex, 0),
            concat(lit("="), value),
        )

    matches = flatten(transform("sought", match_value))
    return join_null_safe(texts, candidates, DOCUMENT_KEY).select(
        *DOCUMENT_KEY, inline(matches)
    )


def _extract_mentions(docs: DataFrame, known: DataFrame | None) -> DataFrame:
    """Return each match with its span, patterns and ``usable`` flag. A text without matches yields one row of nulls.

    Seeds, known values and distinctive tokens with at least four digits are flagged as ``typical`` of personal data.
    """
    value_columns = {
        f"{name}_values": regexp_extract_all("text", lit(regex), 0)
        for name, regex in _PII_PATTERNS.items()
    }
    extracted = docs.select(*document_key_columns(), "text").withColumns(value_columns)
    matches_by_regex = (
        _extract_matches(
            name if name in SEED_KINDS else DISCOVERED_KIND,
            lit(regex),
            col(f"{name}_values"),
            lit(name),
        )
        for name, regex in _PII_PATTERNS.items()
    )
    matches = extracted.select(*DOCUMENT_KEY, inline_outer(concat(*matches_by_regex)))
    matches = (
        matches if known is None else matches.union(_match_known_values(docs, known))
    ).distinct()

    doc_window = Window.partitionBy(*DOCUMENT_KEY).rowsBetween(
        Window.unboundedPreceding, 0
    )
    offset_delta = col("gap") + length("value")
    end = F.sum(offset_delta).over(
        Window.partitionBy(*DOCUMENT_KEY, "search").orderBy("index")
    )
    is_valid = col("search").startswith("=") | _is_valid(col("kind"), col("value"))
    spans = matches.repartition(*DOCUMENT_KEY).withColumns(
        {"end": end, "valid": is_valid}
    )
    is_seed = col("valid") & (col("kind") != DISCOVERED_KIND)
    spans = spans.withColumns(
        {"start": col("end") - length("value"), "is_seed": is_seed}
    )

    prev_seed_end = F.max(when(col("is_seed"), col("end"))).over(
        doc_window.orderBy("start", desc("is_seed"))
    )
    next_seed_start = F.min(when(col("is_seed"), col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_seed = (
        (prev_seed_end > col("start")) | (next_seed_start < col("end"))
    ).eqNullSafe(True)
    is_id_like = (
        (col("search") == DISCOVERED_KIND)
        & _is_distinctive()
        & col("value").rlike("^(?:[^0-9]*+[0-9]){4}")
    )
    return spans.select(
        *DOCUMENT_KEY,
        "kind",
        "start",
        "end",
        "value",
        "is_seed",
        (
            col("is_seed")
            | (col("valid") & (col("kind") == DISCOVERED_KIND) & ~overlaps_seed)
        ).alias("usable"),
        (col("is_seed") | col("search").startswith("=") | is_id_like).alias("typical"),
        _context_patterns(col("before"), col("after")).alias("patterns"),
    )


def _reliability(condition: Column) -> Column:
    # Decimal sums are order-independent, so the result is deterministic for a pattern right at the threshold.
    support = F.sum(when(condition, col("confidence").cast("decimal(10, 9)"))).cast(
        "double"
    )
    return support / (count_if(condition) + _RELIABILITY_SMOOTHING)


def _bootstrap_mentions(
    mentions: DataFrame, known: DataFrame | None, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return the mentions that have a final ``confidence``, possibly duplicated. A value counts once per pattern."""
    usable = mentions.filter("usable")
    mention_patterns = usable.withColumn("pattern", explode("patterns"))
    edges = stash(
        mention_patterns.groupBy("pattern", "value").agg(
            F.max("typical").alias("typical")
        )
    )
    seeds = mentions.filter("is_seed").select("value")
    seeds = (seeds if known is None else seeds.union(known)).withColumn(
        "confidence", lit(1.0)
    )
    value_scores = prepare_lookup_table(seeds.distinct())
    trusted_patterns = None
    # Atypical candidates can raise a pattern's confidence, but never lower it below that of its typical values.
    confidence = greatest(_reliability(col("typical")), _reliability(lit(True))).alias(
        "confidence"
    )
    for _ in range(bootstrap.rounds):
        pattern_scores = (
            edges.join(value_scores, "value", "left").groupBy("pattern").agg(confidence)
        )
        trusted_patterns = prepare_lookup_table(
            pattern_scores.filter(col("confidence") >= bootstrap.min_confidence)
        )
        propagated = (
            edges.filter(_is_distinctive())
            .join(trusted_patterns, "pattern")
            .select("value", "confidence")
            .union(seeds)
        )
        value_scores = prepare_lookup_table(
            propagated.groupBy("value").agg(F.max("confidence").alias("confidence"))
        )
    scored = usable.join(value_scores, "value")
    if trusted_patterns is None:
        return scored.filter("typical")
    return scored.unionByName(
        mention_patterns.filter(~_is_distinctive())
        .join(trusted_patterns, "pattern")
        .drop("pattern")
    )


def _drop_nested_spans(spans: DataFrame) -> DataFrame:
    """Drop spans contained in another of the same kind. For identical spans, keep the highest confidence."""
    window = Window.partitionBy(*DOCUMENT_KEY, "kind").orderBy(
        "start", desc("end"), desc("confidence")
    )
    max_prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return spans.withColumn("reached", max_prev_end).filter(
        "reached IS NULL OR reached < end"
    )


@self_contained
def find_personal_data(
    docs: DataFrame,
    known: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return (doc_id, spans) per document. Spans have kind, start, end and confidence, sorted by kind and start.

    Offsets are in code points, and the end is exclusive. Seeds are the leftmost, non-overlapping matches of each
    regex that pass validation, and are always retained. A discovered value is reported wherever it doesn't overlap a
    seed and isn't nested in a longer value; if it has fewer than six characters, only where it matches a trusted
    pattern. ``known`` may supply additional seed identifiers, of any format and length, in a ``value`` column.

    Texts are never truncated; a null or empty text has no spans. Rows with the same id and text, including null ids,
    are treated as one document and produce one row. Empty input returns no rows.
    """
    known = None if known is None else known.select(col("value").cast("string"))
    mentions = stash(
        _extract_mentions(ensure_parallelism(docs.select("doc_id", "text")), known)
    )
    detections = _drop_nested_spans(_bootstrap_mentions(mentions, known, bootstrap))
    kind_order = array_position(lit(list(KINDS)), col("kind")).alias("order")
    span = struct(
        kind_order, struct("kind", "start", "end", "confidence").alias("span")
    )
    entries = detections.select(*DOCUMENT_KEY, span.alias("entry"))
    with_all_docs = entries.unionByName(
        mentions.select(*DOCUMENT_KEY), allowMissingColumns=True
    )
    spans = sort_array(collect_list("entry"))["span"]
    return (
        with_all_docs.groupBy(*DOCUMENT_KEY).agg(spans.alias("spans")).drop("text_hash")
    )
