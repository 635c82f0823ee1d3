"""Author name disambiguation: resolve which names refer to the same person.

1. A mention is a name in a document. Its features (the ``clue`` column) are the document's co-authors, journals and
   phrases. Every feature is used, weighted by its rarity outside that name's documents.
2. Mentions of the same name form a cluster (the ``career`` column) when their shared feature weight meets a threshold.
3. A name's largest cluster is a person, as is any other cluster whose cohesion exceeds the weight of the name itself.
4. The remaining clusters, and those with only an initial, are assigned to the person with the highest shared feature
   weight, or else to the majority person for that name. Unmatched clusters become separate people.

Names with conflicting middle names or suffixes are never merged. Mentions are grouped by short name and feature to
avoid pairwise comparison. Features are packed into arrays and shuffled once into blocks keyed by short name, where they
are weighted and compared.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    conv,
    count,
    count_if,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    least,
    lit,
    log,
    md5,
    monotonically_increasing_id,
    sequence,
    shiftright,
    sort_array,
    struct,
    substring,
    to_json,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from shelfmark import settings
from shelfmark.functions.missing import is_present
from shelfmark.functions.text import lower_case
from shelfmark.learning.names import (
    has_full_given_name,
    is_compatible_name,
    parse_names,
)
from shelfmark.operators.blocks import BLOCK_COLUMN, PIECES_COLUMN, Blocks, KeyedBlocks
from shelfmark.operators.components import component_roots
from shelfmark.operators.documents import document_authors, phrase_rows
from shelfmark.operators.joins import prepare_lookup_table
from shelfmark.scratch import ScratchTable, cache_on_disk, self_contained, stash
from shelfmark.session import run_concurrently, preferring

# Weight per feature type when the feature is unique to one name. A co-author yields two features, one per name form.
FEATURE_WEIGHTS = {
    "document": 1.0,
    "name": 0.5,
    "short_name": 0.5,
    "journal": 1.0,
    "phrase": 0.35,
}

# Minimum total weight to link two mentions, and the lower threshold to assign a cluster to a person.
MIN_LINK_WEIGHT = 0.8
MIN_ASSIGNMENT_WEIGHT = 0.25

# An author's own name is weighted like this many co-authors of the same rarity.
_FEATURES_PER_NAME = 1.5

# Distinct people with the same name form clusters that cover much of that name's documents. Below this share, assume
# a single author with varying co-authors.
_MIN_RESOLVED_SHARE = 0.3

# Decimal sums are deterministic regardless of row order.
_WEIGHT_TYPE = "decimal(8, 5)"

# Feature columns packed into arrays for the shuffle.
_PACKED_COLUMNS = ("most", "holders", "clue")

# Looking up one feature in a document shuffles about as many bytes as expanding this many. Does not affect results.
_LOOKUP_COST = 4

# A name variant, including all its forms, uses as much block space as this many numeric rows.
_ROWS_PER_SPELLING = 4

# The scratch tables are mostly names and hex keys, which compress poorly with Spark's default codec.
_ZSTD_PARQUET_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


def _hash_key(feature_type: str, value: Column | str) -> Column:
    return xxhash64(lit(feature_type), value)


def _feature_columns(feature_type: str, value: Column | str) -> list[Column]:
    return [
        _hash_key(feature_type, value).alias("clue"),
        lit(FEATURE_WEIGHTS[feature_type]).alias("most"),
    ]


def _mention_digest() -> Column:
    return md5(to_json(array("dkey", "name")))


def _assign_mention_ids(blocks: Blocks, variants: DataFrame) -> DataFrame:
    """Assign ``mention`` IDs in digest order and flag the ``first`` name variant of each mention."""
    block_id = shiftright(
        conv(substring(_mention_digest(), 1, 8), 16, 10).cast("long") * blocks.count, 32
    )
    partitioned = blocks.send(
        variants.withColumn(BLOCK_COLUMN, block_id.cast("int"))
    ).withColumn("digest", _mention_digest())
    # Only identical rows tie in this sort order, so recomputing a lost block produces the same IDs.
    ordered = partitioned.sortWithinPartitions(
        BLOCK_COLUMN, "digest", "author", "written"
    )
    rows = ordered.withColumn("row", monotonically_increasing_id())
    numbered = rows.withColumn(
        "mention", F.min("row").over(Window.partitionBy(BLOCK_COLUMN, "digest"))
    )
    return cache_on_disk(
        numbered.withColumn("first", expr("row = mention")).drop("row", "digest")
    )


def _build_document_features(
    variants: DataFrame, metadata: DataFrame, keywords: DataFrame
) -> tuple[KeyedBlocks, DataFrame]:
    """Return the document blocks and (document, clue, most, holders) for features that two mentions could share.

    ``most`` is the feature's maximum weight, and ``holders`` is its document frequency.
    """
    name_features = inline(
        array(
            *(struct(*_feature_columns(form, form)) for form in ("name", "short_name"))
        )
    )
    journal_docs = metadata.filter(is_present("dkey") & is_present("journal"))
    all_features = (
        variants.select("dkey", name_features)
        .union(
            journal_docs.select(
                "dkey", *_feature_columns("journal", lower_case("journal"))
            )
        )
        .union(
            phrase_rows(keywords).select("dkey", *_feature_columns("phrase", "phrase"))
        )
        .union(variants.select("dkey", *_feature_columns("document", "dkey")))
        .select(_hash_key("document", "dkey").alias("document"), "clue", "most")
    )
    blocks = KeyedBlocks.measure(all_features, "document")
    features = cache_on_disk(blocks.deal(all_features, "clue").distinct())
    is_doc_feature = expr("clue = document")
    doc_freqs = (
        features.filter(~is_doc_feature)
        .groupBy("clue")
        .agg(count("*").cast("int").alias("holders"))
    )
    with_freqs = blocks.look_up(
        features, doc_freqs.filter("holders > 1"), "clue", how="left"
    )
    shareable = with_freqs.filter(isnotnull("holders") | is_doc_feature).fillna(
        {"holders": 1}
    )
    return blocks, cache_on_disk(
        shareable.sortWithinPartitions(BLOCK_COLUMN, "document", "most", "holders")
    )


def _estimate_workloads(mentions: DataFrame, features: DataFrame) -> DataFrame:
    """Estimate the workload for each short name.

    ``widest`` is its largest document above the wide-group threshold, if any, and ``look_up`` says whether to look up
    that document's features instead of expanding them. ``size`` estimates the features left to expand for its mentions.
    """
    rows = features.select("document").union(mentions.select("document"))
    widths = stash(rows.groupBy("document").agg(count("*").alias("width")))
    wide_docs = prepare_lookup_table(
        widths.filter(col("width") > settings.WIDE_GROUP_SIZE.of(features.sparkSession))
    )
    wide_counts = (
        mentions.join(wide_docs, "document")
        .groupBy("short_name", "width", "dkey", "document")
        .count()
    )
    widest = wide_counts.groupBy("short_name").agg(
        F.max(struct("width", "dkey", "document", "count")).alias("top")
    )
    totals = (
        mentions.join(widths.hint("merge"), "document")
        .groupBy("short_name")
        .agg(F.sum("width").alias("total"))
    )
    saved_rows = expr("top.width * top.count")
    remaining_rows = expr("total - top.width * top.count")
    use_lookup = coalesce(saved_rows > _LOOKUP_COST * remaining_rows, lit(False))
    size = when(use_lookup, 2 * remaining_rows).otherwise(col("total"))
    return totals.join(widest, "short_name", "left").select(
        "short_name",
        col("top.document").alias("widest"),
        use_lookup.alias("look_up"),
        size.alias("size"),
    )


def _is_own_name_feature() -> Column:
    return col("clue").isin(col("name"), col("short_name"))


def _pack_features(
    doc_blocks: KeyedBlocks, features: DataFrame, mentions: DataFrame
) -> DataFrame:
    """Join each mention to its document's features, packed into parallel arrays of bounded length."""
    row_number = F.row_number().over(
        Window.partitionBy(BLOCK_COLUMN, "document").orderBy("most", "holders")
    )
    numbered = features.withColumn(
        "pack", floor(row_number / settings.WIDE_GROUP_SIZE.of(features.sparkSession))
    )
    feature_array = sort_array(collect_list(struct(*_PACKED_COLUMNS))).alias("all")
    packed = numbered.groupBy(BLOCK_COLUMN, "document", "pack").agg(feature_array)
    packed = packed.select(
        BLOCK_COLUMN,
        "document",
        *(col("all")[field].alias(field) for field in _PACKED_COLUMNS),
    )
    expanded = doc_blocks.join(packed, mentions.filter("NOT (deferred AND look_up)"))

    other_features = doc_blocks.join(
        features, mentions.filter("look_up AND NOT deferred")
    ).filter(~_is_own_name_feature())
    lookup_keys = doc_blocks.deal(
        other_features.select("short_name", col("widest").alias("document"), "clue"),
        "clue",
    )
    lookup_hits = features.join(
        lookup_keys.distinct().hint("merge"), [BLOCK_COLUMN, "document", "clue"]
    )
    matched = lookup_hits.join(
        mentions.filter("deferred AND look_up"), ["short_name", "document"]
    )
    matched = matched.withColumns({field: array(field) for field in _PACKED_COLUMNS})
    return expanded.unionByName(matched).select(
        "mention", "name", "short_name", "deferred", *_PACKED_COLUMNS
    )


def _build_mention_features(
    variants: DataFrame, metadata: DataFrame, keywords: DataFrame
) -> tuple[KeyedBlocks, DataFrame]:
    """Return the name blocks and each mention's features, hashed with its short name. Equal hashes share a block.

    To avoid a cross product of a very large document's authors and features, each short name defers its widest
    document. Only features that also occur in the name's other documents count for that document. They are looked up
    unless expanding all features is cheaper. No feature shared by two documents is missed.
    """
    doc_blocks, features = _build_document_features(variants, metadata, keywords)
    keys = {
        "document": _hash_key("document", "dkey"),
        **{form: _hash_key(form, form) for form in ("name", "short_name")},
    }
    mentions = (
        variants.filter("first").withColumns(keys).select("mention", "dkey", *keys)
    )
    workloads = stash(_estimate_workloads(mentions, features))
    name_blocks = KeyedBlocks.for_sizes(workloads, "short_name")
    planned = mentions.drop("dkey").join(
        prepare_lookup_table(workloads.drop("size").dropna()), "short_name", "left"
    )
    planned = stash(
        planned.fillna({"look_up": False}).withColumn(
            "deferred", expr("document <=> widest")
        )
    )

    # A skewed short name spans multiple blocks, so its features are shuffled individually.
    is_split = col(PIECES_COLUMN) > 1
    part_index = explode(sequence(lit(1), when(is_split, F.size("clue")).otherwise(1)))
    slices = {
        field: when(is_split, F.slice(field, "part", 1)).otherwise(col(field))
        for field in _PACKED_COLUMNS
    }
    packed = (
        name_blocks.with_pieces(_pack_features(doc_blocks, features, planned))
        .withColumn("part", part_index)
        .withColumns(slices)
    )
    unpacked = inline(arrays_zip(*_PACKED_COLUMNS))
    exploded = name_blocks.deal(packed, col("clue")[0]).select(
        BLOCK_COLUMN, "mention", "name", "short_name", "deferred", unpacked
    )
    return name_blocks, exploded.filter(
        col("deferred") | ~_is_own_name_feature()
    ).withColumn("clue", xxhash64("short_name", "clue"))


def _weight_shared_features(features: DataFrame, num_docs: int) -> DataFrame:
    """Return (mention, hub, clue, weight, rarity) for features shared by multiple mentions of a short name.

    The weight increases with the feature's information content, relative to the information needed to identify those
    mentions' documents. ``hub`` is the first mention with the same name and feature.
    """
    window = Window.partitionBy(BLOCK_COLUMN, "clue")
    with_counts = features.withColumns(
        {"sharers": count("*").over(window), "unsought": F.min("deferred").over(window)}
    )
    doc_freq = least("holders", lit(num_docs))
    information_ratio = log(num_docs / doc_freq) / log(
        (num_docs + 1) / least("sharers", doc_freq)
    )
    factors = {
        "weight": F.pow(information_ratio, 2),
        "rarity": log((num_docs + 1) / doc_freq),
    }
    scores = [
        (col("most") * factor).cast(_WEIGHT_TYPE).alias(name)
        for name, factor in factors.items()
    ]
    hub = (
        F.min("mention")
        .over(Window.partitionBy(BLOCK_COLUMN, "clue", "name"))
        .alias("hub")
    )
    return cache_on_disk(
        with_counts.filter("sharers > 1 AND NOT unsought").select(
            BLOCK_COLUMN, "mention", hub, "clue", *scores
        )
    )


def _cluster_mentions(shared_features: DataFrame) -> DataFrame:
    """Cluster linked mentions by connected components and return (mention, career).

    Each feature adds weight to the edge between a mention and the first mention with that name and feature.
    """
    candidate_pairs = shared_features.filter("mention != hub").groupBy("mention", "hub")
    edges = candidate_pairs.agg(F.sum("weight").alias("weight")).filter(
        col("weight") >= MIN_LINK_WEIGHT
    )
    endpoints = edges.selectExpr(
        "string(hub) AS hub", "explode(array(string(mention), string(hub))) AS mention"
    )
    roots = component_roots(endpoints, "hub", "mention").selectExpr(
        "bigint(mention) AS mention", "bigint(root) AS root"
    )
    return roots.join(
        prepare_lookup_table(
            roots.groupBy("root").agg(F.min("mention").alias("career"))
        ),
        "root",
    ).drop("root")


def _summarize_clusters(
    variants: DataFrame, cluster_features: DataFrame, num_docs: int
) -> DataFrame:
    """Return each cluster's name, number of ``documents``, and whether it counts as a distinct person (``stands``)."""
    repeated = cluster_features.filter("mentions > 1")
    cohesion = repeated.groupBy("career").agg(
        F.sum(expr("(mentions - 1) * rarity")).alias("cohesion")
    )
    summaries = variants.groupBy(
        "career", "name", "base_name", "short_name", "suffix"
    ).agg(F.max("middle").alias("middle"), count_if("first").alias("documents"))
    clusters = stash(summaries.join(cohesion, "career", "left"))
    name_stats = clusters.groupBy("name").agg(
        F.max(struct("documents", "career"))["career"].alias("largest"),
        (_FEATURES_PER_NAME * log((num_docs + 1) / F.sum("documents"))).alias("worth"),
        (count("*") > 1).alias("rivalled"),
    )
    with_stats = clusters.join(
        prepare_lookup_table(name_stats.filter("rivalled").drop("rivalled")),
        "name",
        "left",
    )
    is_distinct_person = expr(
        "largest IS NULL OR career = largest OR coalesce(cohesion > worth, false)"
    )
    return with_stats.withColumn("stands", is_distinct_person).drop(
        "largest", "worth", "cohesion"
    )


def _person_struct() -> Column:
    return struct("documents", "career", "name", "middle", "suffix").alias("person")


def _is_resolved() -> Column:
    return col("stands") & has_full_given_name()


def _match_by_shared_features(
    blocks: Blocks, clusters: DataFrame, cluster_features: DataFrame
) -> DataFrame:
    """Match unresolved clusters to people by shared features and return (career, by_work).

    Each feature's weight counts toward the resolved person who has the most mentions with that feature.
    """
    joined = blocks.look_up(cluster_features, clusters, "career")
    is_resolved = _is_resolved()
    top_candidate = F.max(when(is_resolved, struct("mentions", _person_struct()))).over(
        Window.partitionBy(BLOCK_COLUMN, "clue")
    )
    with_owner = joined.withColumn("owner", top_candidate["person"])
    candidates = with_owner.filter(~is_resolved & is_compatible_name(col("owner")))
    scores = candidates.groupBy("career", col("owner.career").alias("by_work")).agg(
        F.sum("weight").alias("weight")
    )
    best_match = F.max(struct("weight", "by_work"))["by_work"].alias("by_work")
    return (
        scores.filter(col("weight") >= MIN_ASSIGNMENT_WEIGHT)
        .groupBy("career")
        .agg(best_match)
    )


def _find_majority_person(
    clusters: DataFrame, name_col: str, alias: str, min_resolved_share: float = 0
) -> DataFrame:
    """For each name, return the person with more documents than all other people combined, if there is one.

    Falls back to the person with the most documents if all people combined cover less than ``min_resolved_share`` of
    the name's documents.
    """
    name_stats = clusters.groupBy(name_col).agg(
        F.max(when(col("stands"), _person_struct())).alias(alias),
        F.sum(when(col("stands"), col("documents"))).alias("held"),
        F.sum("documents").alias("total"),
    )
    with_majority = name_stats.filter(
        f"2 * {alias}.documents > held OR held < {min_resolved_share} * total"
    )
    return prepare_lookup_table(with_majority.select(name_col, alias))


def _assign_person_ids(
    blocks: Blocks, clusters: DataFrame, cluster_features: DataFrame
) -> DataFrame:
    """Assign each cluster a ``person_id`` and record the matching rule in ``basis``."""
    by_work, by_initial, by_name = run_concurrently(
        clusters.sparkSession,
        lambda: prepare_lookup_table(
            _match_by_shared_features(blocks, clusters, cluster_features)
        ),
        lambda: _find_majority_person(
            clusters.filter(has_full_given_name()), "short_name", "by_initial"
        ),
        lambda: _find_majority_person(
            clusters, "base_name", "by_name", _MIN_RESOLVED_SHARE
        ),
    )
    candidates = (
        clusters.filter(~_is_resolved())
        .join(by_work, "career", "left")
        .join(by_initial, "short_name", "left")
    )
    candidates = candidates.join(by_name, "base_name", "left")
    rules = [
        (isnotnull("by_work") & has_full_given_name(), "by_work", "shared_work"),
        (isnotnull("by_work"), "by_work", "initial_and_shared_work"),
        (
            ~has_full_given_name() & is_compatible_name(col("by_initial")),
            "by_initial.career",
            "likeliest_full_name",
        ),
        (expr("NOT stands AND name = by_name.name"), "by_name.career", "same_name"),
        (col("documents") > 1, "career", "shared_work"),
        (lit(True), "career", "same_name"),
    ]
    outcomes = [
        when(
            condition,
            struct(col(person_col).alias("person_id"), lit(basis).alias("basis")),
        )
        for condition, person_col, basis in rules
    ]
    all_clusters = candidates.unionByName(
        clusters.filter(_is_resolved()), allowMissingColumns=True
    )
    return all_clusters.select("career", inline(array(coalesce(*outcomes))))


@self_contained
def _resolve_people(metadata: DataFrame, keywords: DataFrame) -> DataFrame:
    spark = metadata.sparkSession
    authors = ScratchTable(document_authors(metadata), rows=count("*"))
    names, num_docs = run_concurrently(
        spark,
        lambda: prepare_lookup_table(parse_names(authors.rows)),
        authors.rows.select("dkey").distinct().count,
    )
    mention_blocks = Blocks.holding(spark, authors.metrics["rows"] * _ROWS_PER_SPELLING)
    variants = _assign_mention_ids(mention_blocks, authors.rows.join(names, "author"))
    name_blocks, mention_features = _build_mention_features(
        variants, metadata, keywords
    )
    shared_features = _weight_shared_features(mention_features, num_docs)

    mention_clusters = stash(_cluster_mentions(shared_features))
    variants, shared_features = (
        blocks.look_up(df, mention_clusters, "mention", how="left").withColumn(
            "career", coalesce("career", "mention")
        )
        for blocks, df in ((mention_blocks, variants), (name_blocks, shared_features))
    )
    cluster_features = shared_features.groupBy(
        BLOCK_COLUMN, "career", "clue", "weight", "rarity"
    ).agg(count("*").alias("mentions"))
    cluster_features = cache_on_disk(cluster_features)
    assignments = _assign_person_ids(
        name_blocks,
        stash(_summarize_clusters(variants, cluster_features, num_docs)),
        cluster_features,
    )

    resolved = cache_on_disk(
        mention_blocks.look_up(variants, stash(assignments), "career")
    )
    variant_counts = resolved.groupBy(
        "person_id", "written", (~has_full_given_name()).alias("is_short")
    ).count()
    canonical_name = F.min(struct("is_short", -col("count"), "written"))[
        "written"
    ].alias("person_name")
    people = variant_counts.groupBy(col("person_id").alias("mention")).agg(
        canonical_name
    )
    root_mentions = mention_blocks.look_up(resolved.filter("first"), people, "mention")
    digest = unhex(_mention_digest()).alias("digest")
    people = stash(
        root_mentions.select(col("mention").alias("person_id"), digest, "person_name")
    )
    columns = [
        "dkey",
        "author",
        lower_case(F.hex("digest")).alias("person_id"),
        "person_name",
        "basis",
    ]
    # Only entries with multiple names can refer to a person twice, so only those need deduplication.
    single_name, multi_name = (
        mention_blocks.look_up(resolved.filter(condition), people, "person_id")
        for condition in ("alone", "NOT alone")
    )
    return single_name.select(columns).union(multi_name.select(columns).distinct())


def disambiguate_authors(metadata: DataFrame, keywords: DataFrame) -> DataFrame:
    """Resolve the names in each document's ``author`` entries to a ``person_id`` and canonical ``person_name``.

    ``basis`` records the matching rule: ``shared_work`` or ``same_name``, or, for an initial matched to a full name,
    ``initial_and_shared_work`` or ``likeliest_full_name``.
    """
    with preferring(metadata.sparkSession, _ZSTD_PARQUET_CONF):
        return _resolve_people(metadata, keywords)


def evaluate_pairwise_accuracy(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute pairwise ``precision`` and ``recall`` for mentions with manual ``labels`` (dkey, author, person_no).

    Pair counts are derived from group sizes without materializing the pairs.
    """
    contingency = stash(
        predictions.join(labels, ["dkey", "author"])
        .groupBy("person_id", "person_no")
        .count()
    )

    def count_pairs(*keys: str) -> DataFrame:
        return (
            contingency.groupBy(*keys)
            .agg(F.sum("count").cast("double").alias("n"))
            .agg(F.sum(expr("n * (n - 1)")))
        )

    return (
        count_pairs("person_id", "person_no")
        .toDF("right")
        .select(
            try_divide("right", count_pairs("person_id").scalar()).alias("precision"),
            try_divide("right", count_pairs("person_no").scalar()).alias("recall"),
        )
    )
