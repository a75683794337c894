"""Exact token counts without shuffling any text, using a two-tier lookup inside each task.

The first tier is a broadcast hash table of token counts for frequent pre-tokens. Misses are encoded
through a per-worker cache. The tiers affect only performance, never the counts.

A BPE vocabulary is itself a list of frequent pre-tokens and their subwords, most frequent first.
The table is built from that vocabulary, so the corpus is read once and no shuffle is needed.
"""

from collections.abc import Iterable
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txnrisk.functions.shared import CachedBroadcast
from txnrisk.llm.arrays import get_string_buffers, row_sums
from txnrisk.llm.texts import with_text_measures
from txnrisk.llm.tokenizer import TOKEN_ID, WordTokenizer
from txnrisk.llm.word_table import WordTable, fits_key

TABLE_WORDS = 65_000


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    table_words: int = TABLE_WORDS,
    frequent_words: Iterable[str] = (),
) -> DataFrame:
    """Add or replace ``n_bytes`` and ``n_tokens`` columns with each text's byte and token counts.

    The lookup table holds at most ``table_words`` entries, starting with any ``frequent_words``
    known to occur in the corpus. Null and empty texts have 0 bytes and tokens, and texts are never
    truncated. All rows are preserved, including duplicates, and empty input gives an empty result.
    """
    spark = documents.sparkSession
    tokenizer = WordTokenizer(tokenizer_path)
    tokenizer_bc = CachedBroadcast(spark, tokenizer)
    table_bc = CachedBroadcast(
        spark, _build_token_count_table(tokenizer, frequent_words, table_words)
    )

    def compute_counts(texts: pa.Array) -> dict:
        words, offsets = tokenizer_bc.value.split(texts)
        words = words.dictionary_encode()
        token_counts = table_bc.value.look_up(words.dictionary)
        misses = np.flatnonzero(token_counts < 0)
        encoded = tokenizer_bc.value.encode_cached(words.dictionary.take(misses))
        token_counts[misses] = _count_token_ids(encoded)
        return {
            "n_bytes": np.diff(get_string_buffers(texts)[1]),
            "n_tokens": row_sums(token_counts.take(words.indices.to_numpy()), offsets),
        }

    return with_text_measures(
        documents, compute_counts, "n_bytes bigint, n_tokens bigint", text
    )


def _build_token_count_table(
    tokenizer: WordTokenizer, frequent_words: Iterable[str], limit: int
) -> WordTable:
    texts = pa.array(
        [*islice(frequent_words, limit), *tokenizer.token_texts()], pa.string()
    )
    words = tokenizer.split(texts)[0].unique()
    words = words.filter(fits_key(words))[:limit]
    table = WordTable(len(words))
    table.add(words, _count_token_ids(tokenizer.encode(words)))
    return table


def _count_token_ids(token_ids: pa.Array) -> np.ndarray:
    return np.diff(get_string_buffers(token_ids)[1]) // TOKEN_ID.itemsize
