"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models are trained: a target model on the in-domain documents, and a background model on
all documents. So that they differ only in their training text, they share the same vocabulary,
order and smoothing, and the background counts are scaled down to the size of the target corpus.
Each order is smoothed towards the next lower order, and unigrams towards the uniform distribution:

    P(word | history) = (count(history, word) + prior * P(word | shorter history))
                        / (count(history) + prior)

No n-grams are pruned and neither model is collected on one machine. N-grams are keyed by 64-bit
hashes, and their counts are aggregated in hash buckets and joined back to the source chunks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    explode,
    inline,
    lit,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from txnrisk.llm.arrays import (
    combine_hashes,
    get_string_buffers,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    hash_strings,
)
from txnrisk.llm.texts import split_words
from txnrisk.llm.word_chunks import Chunk, Columns, join_through_buckets, store_chunks
from txnrisk.operators.skew import skew_safe_left_join
from txnrisk.sources.workspace import materialize

ORDER = 2
PRIOR = 100.0
CHUNK_BYTES = 6 * 2**20


def cross_entropy_difference(
    documents: DataFrame,
    is_target: Column,
    key: str = "doc_id",
    text: str = "text",
    order: int = ORDER,
    prior: float = PRIOR,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``key``, ``is_target``, ``n_tokens``, both cross-entropies and ``score`` for each row.

    Text is lowercased and tokenized on whitespace. ``target_entropy`` and ``background_entropy``
    are mean losses in bits per token, and ``score`` is the first minus the second, so lower scores
    are closer to the target. Each row's own counts are left out of both models when it is scored,
    so target rows have no advantage over comparable non-target rows. For the same reason, duplicate
    texts are counted once (as target text if any copy is a target) and share the same metrics.

    A null or blank text has 0 tokens and null metrics. A null ``is_target`` is treated as false,
    and all metrics are null if there is no target text. Duplicate rows are preserved and other
    columns are ignored. A text larger than ``chunk_bytes`` gets its own chunk, and empty input
    produces an empty result.
    """
    if order < 1 or prior <= 0:
        raise ValueError("The order must be at least 1 and the prior positive")
    df = documents.select(
        col(key).alias("key"),
        coalesce(is_target, lit(False)).alias("is_target"),
        col(text).cast("string").alias("text"),
    )
    digest_parts = (F.hex(xxhash64(lit(salt), "text")) for salt in range(2))
    df = df.withColumn("digest", concat_ws("-", *digest_parts))
    digests = materialize(df.drop("text"))
    texts = _deduplicate_texts(df, digests)
    chunks = store_chunks(texts, _tokenize_lowercase, chunk_bytes)
    token_totals = chunks.select(inline("documents")).agg(
        zeroifnull(F.sum(when(col("is_target"), col("n_words")))),
        zeroifnull(F.sum("n_words")),
    )
    target_size, corpus_size = token_totals.first()
    words = chunks.select(explode("words").alias("word"))
    vocabulary_size = words.select(xxhash64("word")).distinct().count()

    def count_ngrams(chunk: Chunk) -> Columns:
        ngrams = list(_iter_ngram_hashes(chunk, order))
        in_target = _target_mask(chunk)
        keys, counts = np.unique(np.concatenate(ngrams), return_counts=True)
        seen, seen_counts = np.unique(
            [hashes[in_target] for hashes in ngrams], return_counts=True
        )
        target_counts = np.zeros_like(counts)
        target_counts[np.searchsorted(keys, seen)] = seen_counts
        return [
            pa.array(column.astype(np.uint64))
            for column in (keys, target_counts, counts)
        ]

    def score(chunk: Chunk, totals: Columns) -> pa.Table:
        lengths = np.diff(chunk.offsets)
        losses = np.zeros((2, len(lengths)))
        if totals and target_size:
            counts = _leave_one_out_counts(chunk, totals, order)
            doc_sizes = np.repeat(lengths, lengths)
            sizes = (
                target_size - doc_sizes * _target_mask(chunk),
                corpus_size - doc_sizes,
            )
            for model, scale in enumerate((1.0, target_size / corpus_size)):
                probs = _token_probabilities(
                    counts[model] * scale,
                    sizes[model] * scale,
                    chunk,
                    vocabulary_size,
                    prior,
                )
                losses[model] = row_sums(-np.log2(probs), chunk.offsets)
        return pa.table([*chunk.documents.flatten(), *losses], names=schema.names)

    schema = StructType.fromDDL("digest string, is_target boolean, n_tokens bigint")
    schema.add("target_loss", "double").add("background_loss", "double")
    per_token = when(lit(target_size > 0), try_divide(lit(1.0), "n_tokens"))
    # A chunk has roughly half as many distinct n-grams as total n-grams.
    losses = join_through_buckets(
        chunks,
        corpus_size * order // 2,
        count_ngrams,
        lambda totals: totals[1:],
        score,
        schema,
    )
    return skew_safe_left_join(digests, losses.drop("is_target"), ["digest"]).select(
        col("key").alias(key),
        "is_target",
        "n_tokens",
        (col("target_loss") * per_token).alias("target_entropy"),
        (col("background_loss") * per_token).alias("background_entropy"),
        ((col("target_loss") - col("background_loss")) * per_token).alias("score"),
    )


def _deduplicate_texts(df: DataFrame, digests: DataFrame) -> DataFrame:
    """Return one row per distinct text, aggregating only the few whose ``digest`` is duplicated."""
    duplicates = digests.groupBy("digest").count().filter("count > 1")
    joined = skew_safe_left_join(
        df.select("digest", "is_target", "text"), duplicates, ["digest"]
    )
    merged = joined.filter("count > 1").groupBy("digest", "text")
    merged = merged.agg(F.max("is_target").alias("is_target"))
    return joined.filter("count IS NULL").drop("count").unionByName(merged)


def _tokenize_lowercase(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(*get_string_buffers(pc.utf8_lower(texts)))[:2]


def _target_mask(chunk: Chunk) -> np.ndarray:
    is_target = chunk.documents.field("is_target").to_numpy(zero_copy_only=False)
    return np.repeat(is_target, np.diff(chunk.offsets))


def _context_lengths(chunk: Chunk) -> np.ndarray:
    return np.arange(len(chunk.positions)) - np.repeat(
        chunk.offsets[:-1], np.diff(chunk.offsets)
    )


def _iter_ngram_hashes(chunk: Chunk, order: int) -> Iterator[np.ndarray]:
    """For n from 1 to ``order``, yield the hash of the n-gram ending at each token (0 if none)."""
    word_hashes = ngram_hashes = hash_strings(chunk.words).take(chunk.positions)
    yield word_hashes
    for history in range(1, order):
        ngram_hashes = combine_hashes(np.roll(ngram_hashes, 1), word_hashes)
        ngram_hashes[_context_lengths(chunk) < history] = 0
        yield ngram_hashes


def _leave_one_out_counts(chunk: Chunk, totals: Columns, order: int) -> np.ndarray:
    """Return each n-gram's count in other documents, indexed by model, order and end position."""
    hashes = np.concatenate(list(_iter_ngram_hashes(chunk, order)))
    keys, ngram_indices = np.unique(hashes, return_inverse=True)
    doc_indices = np.tile(offsets_to_row_indices(chunk.offsets), order)
    in_doc_counts = _count_occurrences(doc_indices * len(keys) + ngram_indices).reshape(
        order, -1
    )
    counts = np.empty((2, *in_doc_counts.shape))
    for model, total in enumerate(totals):
        counts[model] = total.to_numpy()[ngram_indices].reshape(in_doc_counts.shape)
    counts[0] -= in_doc_counts * _target_mask(chunk)
    counts[1] -= in_doc_counts
    return counts


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, how many times its value occurs in the array."""
    sort_indices = np.argsort(values)
    run_lengths = np.diff(run_offsets(values[sort_indices]))
    counts = np.empty(len(values), np.int32)
    counts[sort_indices] = np.repeat(run_lengths, run_lengths)
    return counts


def _token_probabilities(
    counts: np.ndarray,
    n_tokens: np.ndarray,
    chunk: Chunk,
    vocabulary_size: int,
    prior: float,
) -> np.ndarray:
    """Return each token's probability under one model, given the longest available context."""
    probs = (counts[0] + 1) / (n_tokens + vocabulary_size)
    for history in range(1, len(counts)):
        smoothed = (counts[history] + prior * probs) / (
            np.roll(counts[history - 1], 1) + prior
        )
        probs = np.where(_context_lengths(chunk) < history, probs, smoothed)
    return probs
