"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text. Feature hashing bounds the model size: it is a
log-probability matrix with one row per bucket and one column per language, broadcast for scoring.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from txnrisk.functions.shared import CachedBroadcast
from txnrisk.llm.arrays import lengths_to_offsets, run_offsets
from txnrisk.llm.texts import rebatch_by_bytes, with_text_measures

UNDETERMINED = "und"

MAX_ORDER = 3
HASH_BITS = 17
SMOOTHING = 0.5

# Limit on buckets * languages. Each cell takes four bytes in the broadcast matrix.
MAX_MODEL_CELLS = 2**25

CHARACTERS_AT_ONCE = 2**18

MIN_SCORE = 0.8
MIN_FAMILIARITY = 0.5


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes n-grams of up to ``max_order`` characters into ``2 ** hash_bits`` buckets.

    Texts are NFC-normalised and lowercased, and word separators are collapsed to a single space.
    """

    max_order: int = MAX_ORDER
    hash_bits: int = HASH_BITS

    def counts(
        self, texts: list[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield partial counts as sparse (text index, bucket, count) arrays, sorted by text."""
        code_points, offsets = _normalise_to_code_points(texts)
        key_type = np.promote_types(
            np.uint32, np.min_scalar_type(len(texts) << self.hash_bits)
        )
        base_keys = np.arange(len(texts), dtype=key_type) << self.hash_bits
        for start in range(0, len(code_points), CHARACTERS_AT_ONCE):
            # Process long texts in chunks that overlap enough to include n-grams at the boundary.
            stop = start + CHARACTERS_AT_ONCE + self.max_order - 1
            chunk = code_points[start:stop]
            text_keys = np.repeat(base_keys, np.diff(offsets.clip(start, stop)))
            keys = []
            hashes = np.zeros(len(chunk) + 1, np.uint32)
            for shift in range(min(self.max_order, len(chunk))):
                hashes = (hashes[:-1] ^ chunk[shift:]) * np.uint32(0x9E3779B1)
                start_keys = text_keys[: min(len(hashes), CHARACTERS_AT_ONCE)]
                is_same_text = start_keys == text_keys[shift:][: len(start_keys)]
                keys.append(
                    (start_keys | hashes[: len(start_keys)] >> 32 - self.hash_bits)[
                        is_same_text
                    ]
                )
            keys = np.sort(np.concatenate(keys))
            key_offsets = run_offsets(keys)
            rows, buckets = np.divmod(
                keys[key_offsets[:-1]].astype(np.int64), 2**self.hash_bits
            )
            yield rows, buckets, np.diff(key_offsets)


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model. ``unseen`` is each language's log probability for a zero-count bucket."""

    grams: CharNgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    unseen: np.ndarray

    def predict(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add or replace the ``lang_pred``, ``score`` and ``familiarity`` columns.

        Predictions use the full text and no other column. ``score`` is the posterior probability of
        the predicted language, with ties broken by name. ``familiarity`` is the fraction of the
        text's n-grams seen in that language's training data; it is low for unseen scripts. Texts
        that are null or have no letters get ``und`` with both metrics at 0, as do all texts if the
        model has no languages. No rows are added or dropped, and empty input is supported.
        """
        broadcast_model = CachedBroadcast(documents.sparkSession, self)
        schema = "lang_pred string, score double, familiarity double"
        return with_text_measures(
            documents, lambda batch: broadcast_model.value._judge(batch), schema, text
        )

    def _judge(self, texts: pa.Array) -> dict:
        texts, num_languages = texts.to_pylist(), len(self.languages)
        predictions = np.full(len(texts), UNDETERMINED, object)
        score, familiarity, ngram_totals = np.zeros((3, len(texts)))
        if not num_languages:
            return {
                "lang_pred": predictions,
                "score": score,
                "familiarity": familiarity,
            }

        log_scores, seen_counts = np.zeros((2, len(texts), num_languages))
        for rows, buckets, counts in self.grams.counts(texts):
            starts = run_offsets(rows)[:-1]
            log_probs = self.log_probabilities.take(buckets, axis=0)
            log_scores[rows[starts]] += np.add.reduceat(
                log_probs * counts[:, None], starts
            )
            seen_counts[rows[starts]] += np.add.reduceat(
                (log_probs > self.unseen) * counts[:, None], starts
            )
            ngram_totals[rows[starts]] += np.add.reduceat(counts, starts)

        scorable_rows = np.flatnonzero([any(map(str.isalpha, text)) for text in texts])
        log_scores = log_scores[scorable_rows] + self.log_priors
        best_indices = log_scores.argmax(axis=1)
        predictions[scorable_rows] = np.array(self.languages, object)[best_indices]
        score[scorable_rows] = 1 / np.exp(
            log_scores - log_scores.max(axis=1, keepdims=True)
        ).sum(axis=1)
        familiarity[scorable_rows] = (
            seen_counts[scorable_rows, best_indices] / ngram_totals[scorable_rows]
        )
        return {"lang_pred": predictions, "score": score, "familiarity": familiarity}


def fit_language_model(
    documents: DataFrame,
    text: str = "text",
    label: str = "lang",
    grams: CharNgramHasher = CharNgramHasher(),
    smoothing: float = SMOOTHING,
) -> LanguageModel:
    """Train on all rows with a non-null text and ``label``. Rows are not deduplicated."""
    training_df = documents.select(
        col(text).cast("string").alias("text"), col(label).cast("string").alias("label")
    ).dropna()
    num_buckets = 2**grams.hash_bits
    max_languages = MAX_MODEL_CELLS // num_buckets
    label_counts = dict(
        training_df.groupBy("label").count().orderBy("label").take(max_languages + 1)
    )
    if len(label_counts) > max_languages:
        raise ValueError(
            f"Over {max_languages} languages do not fit the model: lower hash_bits"
        )
    label_to_index = {language: index for index, language in enumerate(label_counts)}

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_buckets * len(label_to_index), np.int64)
        for batch in rebatch_by_bytes(batches, "text"):
            labels = np.array(
                [label_to_index[language] for language in batch["label"].to_pylist()]
            )
            for rows, buckets, counts in grams.counts(batch["text"].to_pylist()):
                np.add.at(totals, buckets * len(label_to_index) + labels[rows], counts)
        yield pa.record_batch({"cell": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_counts_df = training_df.mapInArrow(count_ngrams, "cell bigint, n bigint")
    totals = partial_counts_df.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((num_buckets, len(label_to_index)))
    counts.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()

    smoothed_totals = counts.sum(axis=0) + smoothing * max(1, counts.any(axis=1).sum())
    doc_counts = np.array(list(label_counts.values()), float)
    return LanguageModel(
        grams,
        tuple(label_counts),
        np.log(doc_counts / doc_counts.sum()),
        np.log((counts + smoothing) / smoothed_totals).astype(np.float32),
        np.log(smoothing / smoothed_totals).astype(np.float32),
    )


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    text: str = "text",
    languages: list[str] | None = None,
    min_score: float = MIN_SCORE,
    min_familiarity: float = MIN_FAMILIARITY,
) -> DataFrame:
    """Keep rows confidently classified as one of ``languages`` (default: all model languages).

    Texts that are null, have no letters or tie between languages are dropped. Texts are never
    truncated, and duplicate rows are kept or dropped together. All input columns are preserved
    regardless of name, and empty input returns an empty result.
    """
    wrapped_df = documents.select(struct("*").alias("row"), col(text).alias("text"))
    is_target_language = col("lang_pred").isin(
        list(model.languages if languages is None else languages)
    )
    is_confident = (col("score") >= min_score) & (col("familiarity") >= min_familiarity)
    return (
        model.predict(wrapped_df)
        .filter(is_target_language & is_confident)
        .select("row.*")
    )


def _normalise_to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets of the normalised texts, each space-padded at both ends."""
    padded = [f" {unicodedata.normalize('NFC', text).lower()} " for text in texts]
    offsets = lengths_to_offsets([len(text) for text in padded])
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")

    translation_table = np.full(
        max(127, code_points.max(initial=0)) + 1, ord(" "), np.uint32
    )
    for code_point in [
        *range(128),
        *np.unique(code_points[code_points >= 128]).tolist(),
    ]:
        if unicodedata.category(chr(code_point))[0] in "LM":
            translation_table[code_point] = code_point
    code_points = translation_table.take(code_points)

    is_extra_space = code_points == ord(" ")
    is_extra_space[1:] &= is_extra_space[:-1]
    is_extra_space[offsets[:-1]] = False
    return code_points[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )
