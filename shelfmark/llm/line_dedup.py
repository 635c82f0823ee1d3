"""Remove exact and near-duplicate lines from a corpus, using only DataFrame operations.

Exact duplicates are handled first. Each remaining line gets a MinHash signature of its character shingles, hashing
each shingle only once: the hashes form a ring, and each LSH band takes the first few after one of several evenly
spaced cut points. These are the minimum values under a rotation of the ring, so two lines with Jaccard similarity J
collide in a band with probability of about J ** band_rows. With few hashes, the bands overlap and become redundant,
so those lines get extra bands from independently seeded hashes. Lines that share a band are verified on their full
shingle sets, and union-find groups the verified pairs into connected components.
"""

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from shelfmark.functions import prevent_inlining
from shelfmark.llm import linking
from shelfmark.llm.corpus import (
    DOCUMENT_KEY,
    document_key_columns,
    join_null_safe,
    ensure_parallelism,
)
from shelfmark.operators.joins import prepare_lookup_table, sample_fraction
from shelfmark.scratch import self_contained, stash

_HASH_RING_SIZE = 1 << 32
# Number of binary search steps used to locate a cut point; enough for all but the longest lines.
_SEARCH_BITS = 11
_BYTES_PER_CHARACTER = 2
# Lines are identified by two independent 64-bit hashes.
_FINGERPRINT_COLUMNS = ["line_hash", "line_check"]
# For buckets up to this size, verifying pairs directly is cheaper than building sketches.
_SMALL_BUCKET_SIZE = 4


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH settings for detecting near-duplicate lines.

    Characters are UTF-16 code units. The default bands detect a pair exactly at the threshold with probability 0.998,
    even for very short lines, and a pair with similarity 0.9 with probability of about 0.999997.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 12
    band_rows: int = 4

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_chars, self.bands, self.band_rows) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and all sizes must be positive."
            )

    def shingles(self, line_col: str, hash_function: str = "xxhash64") -> Column:
        """Return a line's shingle hashes, including duplicates. A line shorter than a shingle yields one hash."""
        width = self.shingle_chars * _BYTES_PER_CHARACTER
        starts = f"sequence(1, greatest(length(units) - {width - 1}, 1), {_BYTES_PER_CHARACTER})"
        hashes = f"transform({starts}, start -> {hash_function}(substring(units, start, {width})))"
        # Fixed-width code units allow constant-time slicing. Binding them to a lambda argument avoids a copy per slice.
        return expr(
            f"transform(array(coalesce(encode({line_col}, 'UTF-16BE'), X'')), units -> {hashes})[0]"
        )

    def _with_seeded_buckets(self, rings: DataFrame) -> DataFrame:
        """Add a ``seeded`` bucket for each band a ring has too few distinct hashes for, with one seed per band row."""
        band_rows = self.band_rows
        signature_size = self.bands * self.band_rows
        # Checking a prefix is almost always sufficient to confirm that a long ring has enough distinct hashes.
        prefix = f"array_distinct(slice(ring, 1, {signature_size + 2 * band_rows}))"
        distinct_hashes = expr(
            f"if(size({prefix}) < {signature_size}, array_distinct(ring), NULL)"
        )
        seeds = f"sequence(0, {signature_size - 1} - size(hashes), {band_rows})"
        min_hashes = ", ".join(
            f"array_min(transform(hashes, hash -> xxhash64(seed + {row}, hash)))"
            for row in range(band_rows)
        )
        buckets = expr(f"transform({seeds}, seed -> xxhash64({min_hashes}))")
        seeded_buckets = when(array_size("hashes") < signature_size, buckets).otherwise(
            array()
        )
        return (
            rings.withColumn("hashes", distinct_hashes)
            .withColumn("seeded", seeded_buckets)
            .drop("hashes")
        )

    def post(self, lines: DataFrame) -> DataFrame:
        """Return a (bucket, line_hash) posting for each band of each line."""
        cut_points = f"array({', '.join(f'{band * _HASH_RING_SIZE // self.bands}L' for band in range(self.bands))})"
        rings = lines.select(
            "line_hash", sort_array(self.shingles("line", "crc32")).alias("ring")
        )
        rings = self._with_seeded_buckets(rings)
        # For long rings, skip the blocks that end before the cut point.
        block_size = 1 << _SEARCH_BITS
        block_ends = f"sequence({block_size - 1}, size(ring) - 1, {block_size})"
        skip_offsets = f"transform({cut_points}, cut -> {block_size} * size(filter({block_ends}, last -> ring[last] < cut)))"
        rings = rings.selectExpr(
            "*", f"if(size(ring) < {block_size}, NULL, {skip_offsets}) AS skips"
        )
        # Append the seeded buckets to the cut points to produce both band types in a single pass over the lines.
        bands = rings.selectExpr(
            "line_hash",
            "ring",
            "skips",
            f"posexplode(concat({cut_points}, seeded)) AS (band, cut)",
        )
        bands = bands.withColumn("start", expr("ifnull(get(skips, band), 0)"))
        # Binary search for the cut point, unrolled to stay within whole-stage codegen.
        for step in (1 << bit for bit in reversed(range(_SEARCH_BITS))):
            bands = bands.withColumn(
                "start",
                expr(f"if(get(ring, start | {step - 1}) < cut, start | {step}, start)"),
            )

        # Deduplicating hashes is expensive and rarely needed, so fall back to progressively longer slices of the ring.
        band_rows = self.band_rows
        value_cols = [f"value_{row}" for row in range(self.band_rows)]
        is_ascending = " AND ".join(
            ["true", *(f"{a} < {b}" for a, b in pairwise(value_cols))]
        )
        lookahead = f"array_distinct(slice(ring, start + 1, {2 * band_rows}))"
        rotated_ring = "array_distinct(concat(slice(ring, start + 1, size(ring)), slice(ring, 1, start)))"
        bucket = f"""CASE WHEN band >= {self.bands} THEN cut
            WHEN {is_ascending} THEN xxhash64(band, array({", ".join(value_cols)}))
            WHEN size({lookahead}) >= {band_rows} THEN xxhash64(band, slice({lookahead}, 1, {band_rows}))
            ELSE xxhash64(band, slice({rotated_ring}, 1, {band_rows})) END AS bucket"""
        value_exprs = (
            f"ring[(start + {row}) % size(ring)] AS {name}"
            for row, name in enumerate(value_cols)
        )
        return bands.selectExpr("*", *value_exprs).selectExpr(bucket, "line_hash")

    def sketches(self, lines: DataFrame) -> DataFrame:
        shingle_sets = lines.select(
            "node", array_distinct(self.shingles("line")).alias("set")
        )
        shingles = shingle_sets.select("node", explode_outer("set").alias("shingle"))
        bits = shingles.selectExpr(
            "node",
            f"pmod(shingle >> 6, {linking.BITMAP_WORDS}) AS word",
            "shiftleft(1L, int(shingle & 63)) AS bit",
        )
        bitmap_words = ", ".join(
            f"bit_xor(if(word = {word}, bit, 0L))"
            for word in range(linking.BITMAP_WORDS)
        )
        return bits.groupBy("node").agg(
            count("*").alias("size"), expr(f"array({bitmap_words})").alias("bitmap")
        )

    def verified(self, pairs: DataFrame, lines: DataFrame) -> DataFrame:
        shingle_sets = linking.join_pair_attributes(
            pairs, lines.select("node", "line")
        ).select(
            "a",
            "b",
            explode(
                array(array(self.shingles("a_line"), self.shingles("b_line")))
            ).alias("sets"),
        )
        shingle_sets = shingle_sets.withColumn(
            "shared", prevent_inlining(expr("size(array_intersect(sets[0], sets[1]))"))
        )
        # Counting duplicates can only overestimate the union, so this bound confirms most pairs without computing it.
        jaccard_lower_bound = expr("shared / (size(sets[0]) + size(sets[1]) - shared)")
        jaccard = expr("shared / size(array_union(sets[0], sets[1]))")
        return shingle_sets.filter(
            (jaccard_lower_bound >= self.threshold) | (jaccard >= self.threshold)
        ).select("a", "b")


def _has_content(text_col: str) -> Column:
    """Check that the text is not blank. The first byte is usually enough, which avoids decoding the rest."""
    return (col(text_col) >= "!") | col(text_col).rlike(r"\S")


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its fingerprint and its position in the corpus (``place``)."""
    lines = docs.select(*document_key_columns(), "text").select(
        *DOCUMENT_KEY, posexplode(split("text", "\n")).alias("no", "line")
    )
    return lines.filter(_has_content("line")).select(
        struct(isnull("doc_id").alias("unnumbered"), *DOCUMENT_KEY, "no").alias(
            "place"
        ),
        xxhash64("line").alias("line_hash"),
        xxhash64(lit(1), "line").alias("line_check"),
        "line",
    )


def _find_near_duplicate_lines(
    lines: DataFrame,
    duplicate_groups: DataFrame,
    sample: DataFrame,
    similarity: LineSimilarity,
) -> DataFrame:
    """Return the positions of lines that remain after exact deduplication but are not first in their component."""

    def drop_exact_duplicates(df: DataFrame) -> DataFrame:
        return (
            df.join(duplicate_groups, _FINGERPRINT_COLUMNS, "left")
            .filter("first IS NULL OR place = first")
            .drop("first")
        )

    collisions = stash(
        linking.drop_singleton_buckets(
            similarity.post(drop_exact_duplicates(lines)), similarity.post(sample)
        )
    )
    candidate_hashes = prepare_lookup_table(
        collisions.groupBy("line_hash").agg(F.max("members").alias("members"))
    )
    candidates = stash(
        drop_exact_duplicates(lines.join(candidate_hashes, "line_hash")).withColumn(
            "node", monotonically_increasing_id()
        )
    )

    # Near-duplicates often share every bucket with their original, so break ties in favour of the most frequent line.
    node_postings = collisions.join(
        candidates.selectExpr("line_hash", "node", "1 - 1 / ifnull(times, 1) AS edge"),
        "line_hash",
    )
    postings = linking.with_centrality(
        node_postings.withColumn("members", expr("members + edge"))
    )
    sketches = stash(
        similarity.sketches(candidates.filter(col("members") > _SMALL_BUCKET_SIZE))
    )
    roots = linking.link_similar(
        postings,
        sketches,
        similarity.threshold,
        lambda pairs: similarity.verified(pairs, candidates),
    )

    members = candidates.join(roots, "node", "left").select(
        "place", coalesce("root", "node").alias("root")
    )
    first_positions = prepare_lookup_table(
        members.groupBy("root").agg(F.min("place").alias("first"))
    )
    return (
        members.join(first_positions, "root").filter("place != first").select("place")
    )


@self_contained
def duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return (doc_id, text_hash, removed) per affected document, with the sorted 0-based line numbers to remove."""
    lines = _explode_lines(ensure_parallelism(docs.select("doc_id", "text")))
    # Store the text for only a sample of lines, so hot buckets can be detected without another scan.
    is_sampled = (
        pmod("line_check", lit(_HASH_RING_SIZE))
        < sample_fraction(lines) * _HASH_RING_SIZE
    )
    occurrences = stash(lines.withColumn("line", when(is_sampled, col("line"))))
    sample = occurrences.select("line_hash", "line").dropna().distinct()
    groups = occurrences.groupBy(_FINGERPRINT_COLUMNS).agg(
        F.min("place").alias("first"), count("*").alias("times")
    )
    duplicate_groups = prepare_lookup_table(groups.filter("times > 1"))

    exact_duplicates = (
        occurrences.join(duplicate_groups, _FINGERPRINT_COLUMNS)
        .filter("place != first")
        .select("place")
    )
    all_duplicates = exact_duplicates.union(
        _find_near_duplicate_lines(lines, duplicate_groups, sample, similarity)
    )
    return (
        all_duplicates.select("place.*")
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_set("no")).alias("removed"))
    )


def _with_deduplicated_text(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each input ``row`` as a struct, with its ``removed`` line numbers and deduplicated ``text``."""
    keyed_docs = docs.select(struct("*").alias("row"), *document_key_columns())
    joined = join_null_safe(
        keyed_docs,
        prepare_lookup_table(duplicate_lines(docs, similarity)),
        DOCUMENT_KEY,
        "left",
    )
    retained_lines = "transform(array_except(sequence(0, size(lines) - 1), removed), no -> lines[no])"
    deduplicated_text = expr(
        f"transform(array(split(row.text, '\\n')), lines -> array_join({retained_lines}, '\\n'))[0]"
    )
    return joined.select(
        "row",
        when(isnull("removed"), col("row.text"))
        .otherwise(deduplicated_text)
        .alias("text"),
        coalesce("removed", array()).alias("removed"),
    )


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return (doc_id, text, removed_lines) for each row, with exact and near-duplicate lines removed from the text.

    Lines are split on line feeds. The first line of each component is kept, ordered by ``doc_id`` (nulls last) and
    then position; duplicates within a document are removed too. Blank lines are always kept. Null text stays null,
    and text with every line removed becomes empty. Rows with the same id and text count as one document and get the
    same result. Texts and lines have no length limit, and empty input returns no rows.
    """
    return _with_deduplicated_text(docs, similarity).select(
        "row.doc_id", "text", col("removed").alias("removed_lines")
    )


def remove_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate lines as in ``dedup_lines``, preserving all columns and dropping documents that become blank."""
    cleaned = _with_deduplicated_text(docs, similarity).filter(
        (size("removed") == 0) | _has_content("text")
    )
    return cleaned.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")
