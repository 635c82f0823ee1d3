"""Language identification using rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of a language or a document, ordered by frequency. A document is
assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc

from shelfmark.llm.batches import (
    rebatch_by_bytes,
    frugal,
    concat_ranges,
    find_run_starts,
)
from shelfmark.llm.corpus import ensure_parallelism
from shelfmark.operators.ranking import top_per_group

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_BASE = np.int64(0x2545F4914F6CDD1D)
_MAX_CHUNK_CHARS = 1 << 17
_BATCH_BYTES = 8 << 20
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


def _build_letter_mask() -> np.ndarray:
    return np.char.isalpha(np.arange(0x110000, dtype=np.uint32).view("U1"))


def _hash_ngrams(text: str, letter_mask: np.ndarray) -> np.ndarray:
    """Hash the n-grams of each lowercased word (run of letters), padded with a space on both sides."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    is_letter = letter_mask[code_points]
    ngrams = code_points = np.where(is_letter, code_points, ord(" ")).astype(np.int64)
    hashes = [code_points[is_letter]]
    within_word = is_letter[:-1] | is_letter[1:]
    for n in range(2, _MAX_NGRAM_LENGTH + 1):
        ngrams = ngrams[:-1] * _NGRAM_HASH_BASE + code_points[n - 1 :]
        hashes.append(ngrams[within_word])
        within_word = within_word[:-1] & is_letter[n - 1 : -1]
    return np.concatenate(hashes)


def _count_ngrams(text: str, letter_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-gram hashes and their counts. Long texts are split recursively between words."""
    split_at = (
        text.find(" ", len(text) // 2, -1) if len(text) > _MAX_CHUNK_CHARS else -1
    )
    if split_at < 0:
        return np.unique(_hash_ngrams(text, letter_mask), return_counts=True)
    halves = _count_ngrams(text[:split_at], letter_mask), _count_ngrams(
        text[split_at:], letter_mask
    )
    ngrams, counts = map(np.concatenate, zip(*halves, strict=True))
    order = ngrams.argsort(kind="stable")
    starts = find_run_starts(ngrams[order])
    return ngrams[order[starts]], np.add.reduceat(counts[order], starts)


@dataclass(frozen=True)
class LanguageProfiles:
    """All profile entries as parallel arrays of n-gram hash, language index and rank, sorted by hash."""

    languages: Sequence[str]
    size: int
    grams: np.ndarray
    language_of: np.ndarray
    rank_of: np.ndarray

    def nearest(self, document_profile: np.ndarray) -> tuple[str, float]:
        """Return the language with the smallest out-of-place distance and its score, 1 - distance / max possible."""
        if not len(document_profile) or not self.languages:
            return UNDETERMINED, 0.0
        starts = np.searchsorted(self.grams, document_profile)
        match_counts = (
            np.searchsorted(self.grams, document_profile, side="right") - starts
        )
        entries = concat_ranges(starts, match_counts)
        rank_diffs = np.abs(
            self.rank_of[entries]
            - np.repeat(np.arange(len(document_profile)), match_counts)
        )
        # An n-gram missing from a language gets the maximum penalty, so only matching n-grams add to the score.
        scores = np.bincount(
            self.language_of[entries],
            np.maximum(self.size - rank_diffs, 0),
            len(self.languages),
        )
        return self.languages[scores.argmax()], float(scores.max()) / (
            self.size * len(document_profile)
        )


def learn_profiles(
    labelled_docs: DataFrame, size: int = 1000, max_languages: int = 2000
) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams per ``lang``, using the full ``text`` of each row.

    Ties are broken by n-gram hash. Rows with a null label or text are ignored, and duplicate rows are all counted.
    The profiles are sent to every task, so more than ``max_languages * size`` entries raise a ``ValueError``.
    """

    @frugal
    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        letter_mask = _build_letter_mask()
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                ngrams, counts = _count_ngrams(" ".join(texts.to_pylist()), letter_mask)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(language, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }
                )

    partial_counts = (
        labelled_docs.select("lang", "text")
        .dropna()
        .mapInArrow(count_partition_ngrams, "lang string, gram long, n long")
    )
    counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    entries = (
        top_per_group(counts, "lang", [desc("n"), "gram"], size)
        .limit(max_languages * size + 1)
        .toArrow()
    )
    if len(entries) > max_languages * size:
        raise ValueError(f"The labels name more than {max_languages} languages.")
    entries = entries.sort_by("gram")
    languages = sorted(entries["lang"].unique().to_pylist())
    language_indices = pc.index_in(
        entries["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    return LanguageProfiles(
        languages,
        size,
        entries["gram"].to_numpy(),
        language_indices,
        entries["place"].to_numpy() - 1,
    )


def _predict_language(profiles: LanguageProfiles, document_ngrams: int) -> Column:
    def predict(text: str | None, letter_mask: np.ndarray) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(text or "", letter_mask)
        return profiles.nearest(
            ngrams[np.argsort(-counts, kind="stable")[:document_ngrams]]
        )

    @arrow_udf("lang_pred string, score double")
    @frugal
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        letter_mask = _build_letter_mask()
        for texts in batches:
            yield pa.array(
                [predict(text.as_py(), letter_mask) for text in texts], _PREDICTION_TYPE
            )

    return predict_udf("text")


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, document_ngrams: int = 300
) -> DataFrame:
    """Return (doc_id, lang_pred, score) for each row, based only on the most frequent n-grams of its full text.

    Scores range from 0 (no shared n-grams) to 1 (identical ranks). Null texts and texts without letters get ``und``
    with score 0, as do all texts if the profiles are empty. Ties go to the language that sorts first. Null and
    duplicate ids are preserved, and empty input returns no rows.
    """
    docs = ensure_parallelism(docs.select("doc_id", "text"))
    return docs.select(
        "doc_id", _predict_language(profiles, document_ngrams).alias("guess")
    ).select("doc_id", "guess.*")


def filter_known_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.25,
    document_ngrams: int = 300,
) -> DataFrame:
    """Keep rows whose language is identified with a score of at least ``min_score``, preserving all columns."""
    prediction = _predict_language(profiles, document_ngrams)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
