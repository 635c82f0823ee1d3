"""Queries that run each operator on a full table in a data directory, with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from shelfmark.llm import byte_bpe, language_id, mixing, personal_data
from shelfmark.llm.chunks import resolve_tokenizer_path
from shelfmark.llm.corpus import read_documents, read_embeddings
from shelfmark.llm.licences import scan_licences
from shelfmark.llm.line_dedup import dedup_lines
from shelfmark.llm.near_dedup import find_near_duplicates
from shelfmark.llm.quantised_search import nearest_neighbours
from shelfmark.llm.token_shards import TokenShards
from shelfmark.llm.voronoi_search import quantise_embeddings, top_inner_products
from shelfmark.scratch import scratch_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (1, 2, 3)


def is_held_out() -> Column:
    """Return a predicate selecting the quarter of the documents that is held out from training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near duplicates of earlier lines removed."""
    return dedup_lines(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using profiles trained on the documents that aren't held out."""
    docs = read_documents(spark, data_dir)
    predictions = language_id.identify_languages(
        docs, language_id.learn_profiles(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Write the tokenised documents to compressed shards, then read back each document's offset and checksum."""
    shards = TokenShards(spark, output_folder or scratch_folder(spark, "tokens"))
    shards.write(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(TOKENIZER_FILE),
        END_OF_DOCUMENT,
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, and whether the document is kept."""
    return find_near_duplicates(read_documents(spark, data_dir))


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 75 * (x.n + y.n - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the same size as the corpus."""
    docs = read_documents(spark, data_dir)
    return mixing.mix_plan(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's PII: counts and a digest for the seed kinds, and all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return personal_data.find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in personal_data.SEED_KINDS
        ),
        sha2(format_spans(filter_spans(*personal_data.SEED_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth vector."""
    vectors = read_embeddings(spark, data_dir)
    return nearest_neighbours(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.v, c.v) AS score
    FROM usable q JOIN usable c ON q.vec_id % 100 = 0 AND q.vec_id != c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document."""
    return scan_licences(read_documents(spark, data_dir))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and of the decoded bytes."""
    ranks = byte_bpe.read_ranks(resolve_tokenizer_path(RANKS_FILE))
    return byte_bpe.encode_documents(read_documents(spark, data_dir), ranks).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(byte_bpe.pack_token_ids("ids"), 256).alias("ids_sha256"),
        sha2(byte_bpe.decode("ids", ranks), 256).alias("decoded_sha256"),
    )


def top_scoring_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty highest integer inner products for every twentieth vector."""
    vectors = quantise_embeddings(read_embeddings(spark, data_dir), scale=64)
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


TOP_SCORING_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM usable q JOIN usable c ON q.vec_id % 20 = 0 AND q.vec_id != c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""
