"""Store a tokenised corpus as a Huffman-coded stream of token ids with block-level random access.

The output folder contains two tables. They are written by Spark, so any file system is supported
and retried tasks leave no partial files.

* ``code.parquet``: the code length of each token id, based on corpus-wide frequencies. The code is
  canonical, so it can be rebuilt from the lengths alone.
* ``segments.parquet``: the partitioned stream in ascending key order, a few million ids per row.
  Each row has its ``start`` offset in the stream, its id count, its documents' ``keys`` and
  ``lengths``, the encoded ``bits``, and ``checkpoints``: the bit offset of every block of ids.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit, spark_partition_id, xxhash64

from txnrisk.functions.expressions import large_literal
from txnrisk.functions.shared import CachedBroadcast
from txnrisk.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_singleton_list_array,
    pack,
    unpack,
)
from txnrisk.llm.huffman import HuffmanCode, compute_code_lengths
from txnrisk.llm.texts import rebatch_by_bytes
from txnrisk.llm.tokenizer import TOKEN_ID, WordTokenizer, gather_token_ids
from txnrisk.llm.word_chunks import LARGE_ROW_PARQUET_OPTIONS
from txnrisk.sources.formats import safe_overwrite_writer
from txnrisk.sources.outputs import JobOutput, read_output
from txnrisk.sources.workspace import ScratchTable

MAX_CODE_BITS = 18
BLOCK_IDS = 512
SEGMENT_BYTES = 4 * 2**20


def write_token_files(
    documents: DataFrame,
    tokenizer_path: str,
    folder: str | None = None,
    eos_id: int = 0,
    key_col: str = "doc_id",
    text_col: str = "text",
    max_code_bits: int = MAX_CODE_BITS,
    block_ids: int = BLOCK_IDS,
    segment_bytes: int = SEGMENT_BYTES,
) -> str:
    """Tokenise each document in full, append ``eos_id``, write the ids and return the folder.

    ``key_col`` must be an integer column. Null or empty text produces only the EOS id. Null keys
    sort first, and rows with duplicate keys are all written, ordered by text hash. Empty input
    produces an empty stream. Text larger than a segment gets its own segment. Other columns are
    ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(
        col(key_col).cast("long").alias("key"),
        col(text_col).cast("string").alias("text"),
    )
    segments = _tokenise_segments(texts, tokenizer_path, eos_id, segment_bytes)
    with (
        ScratchTable(
            segments, compression="none", **LARGE_ROW_PARQUET_OPTIONS
        ) as raw_df,
        JobOutput(spark, "token_files", folder) as output,
    ):
        lengths = compute_code_lengths(_count_token_frequencies(raw_df), max_code_bits)
        code = CachedBroadcast(spark, HuffmanCode(lengths))

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for segment in _iter_single_row_batches(batches):
                bits, checkpoints = code.value.encode(
                    unpack(segment["ids"][0].as_py()), block_ids
                )
                encoded = segment.drop_columns("ids").append_column(
                    "bits", pa.array([bits])
                )
                yield encoded.append_column(
                    "checkpoints", to_singleton_list_array(checkpoints)
                )

        schema = (
            raw_df.drop("ids").schema.toDDL()
            + ", bits binary, checkpoints array<bigint>"
        )
        encoded_df = raw_df.mapInArrow(encode, schema).withColumns(
            {
                "start": col("start") + _partition_offsets(raw_df)[col("part")],
                "part": format_string("%06d", "part"),
                "block_ids": lit(block_ids),
            }
        )
        # An empty table only preserves its schema when written unpartitioned.
        path = output.path("segments.parquet")
        partition_cols = ["part"] if lengths.any() else []
        writer = safe_overwrite_writer(
            encoded_df.sortWithinPartitions("part", "start"), path, partition_cols
        )
        writer.options(compression="none", **LARGE_ROW_PARQUET_OPTIONS).parquet(path)
        code_table = pa.table(
            {"id": np.arange(len(lengths)), "bits": lengths.astype(np.int32)}
        )
        output.save("code", spark.createDataFrame(code_table).coalesce(1))
    return output.folder


def read_token_files(
    spark: SparkSession,
    folder: str,
    key_col: str = "doc_id",
    start: int = 0,
    stop: int | None = None,
) -> DataFrame:
    """Read each document's ``key_col``, ``start`` offset, ``n_tokens`` and ``token_ids``.

    If ``start`` or ``stop`` is given, only documents that begin in that range of the stream are
    read, and only the blocks containing them are decoded.
    """
    lengths = (
        read_output(spark, folder, "code").toArrow().sort_by("id")["bits"].to_numpy()
    )
    code = CachedBroadcast(spark, HuffmanCode(lengths.astype(np.uint8)))
    stop = 2**63 - 1 if stop is None else stop

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_single_row_batches(batches):
            base_offset = segment["start"][0].as_py()
            block_ids = segment["block_ids"][0].as_py()
            offsets = lengths_to_offsets(segment["lengths"].flatten().to_numpy())
            first, last = np.searchsorted(base_offset + offsets[:-1], [start, stop])
            if first >= last:
                continue
            offsets = offsets[first : last + 1]
            blocks = slice(offsets[0] // block_ids, -(-offsets[-1] // block_ids))
            checkpoints = segment["checkpoints"].flatten().to_numpy()[blocks]
            rel_offsets = offsets - blocks.start * block_ids
            ids = code.value.decode(
                segment["bits"][0].as_py(), checkpoints, block_ids, rel_offsets[-1]
            )
            yield pa.record_batch(
                {
                    "key": segment["keys"].flatten()[first:last],
                    "start": base_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": to_binary_array(
                        ids.astype(TOKEN_ID), rel_offsets
                    ).cast(pa.binary()),
                }
            )

    segments = read_output(spark, folder, "segments")
    overlapping = segments.filter(
        (col("start") < stop) & (col("start") + col("n_ids") > start)
    )
    schema = "key bigint, start bigint, n_tokens bigint, token_ids binary"
    return overlapping.mapInArrow(decode, schema).withColumnRenamed("key", key_col)


def _tokenise_segments(
    texts: DataFrame, tokenizer_path: str, eos_id: int, segment_bytes: int
) -> DataFrame:
    """Tokenise texts into raw segments, with ``start`` offsets relative to each partition."""
    tokenizer = CachedBroadcast(texts.sparkSession, WordTokenizer(tokenizer_path))

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in rebatch_by_bytes(batches, "text", segment_bytes):
            words, offsets = tokenizer.value.split(batch["text"])
            words = words.dictionary_encode()
            word_token_ids = tokenizer.value.encode_cached(words.dictionary)
            ids, offsets = gather_token_ids(word_token_ids, words.indices, offsets)
            ids = np.insert(ids, offsets[1:], eos_id)
            yield pa.record_batch(
                {
                    "part": batch["part"][:1],
                    "start": [start],
                    "n_ids": [len(ids)],
                    "keys": to_singleton_list_array(batch["key"]),
                    "lengths": to_singleton_list_array(np.diff(offsets) + 1),
                    "ids": [pack(ids)],
                }
            )
            start += len(ids)

    sort_cols = ["key", xxhash64("text")]
    sorted_texts = texts.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    return sorted_texts.withColumn("part", spark_partition_id()).mapInArrow(
        tokenise,
        """part int, start bigint, n_ids bigint, keys array<bigint>, lengths array<bigint>,
           ids binary""",
    )


def _count_token_frequencies(segments: DataFrame) -> np.ndarray:
    """Count each token id across the corpus. The result is bounded by the vocabulary size."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_single_row_batches(batches):
            counts = np.bincount(unpack(segment["ids"][0].as_py()))
            yield pa.record_batch(
                {"id": np.flatnonzero(counts), "n": counts[counts > 0]}
            )

    partial_counts = segments.select("ids").mapInArrow(
        count_tokens, "id bigint, n bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(totals["id"].to_numpy().max(initial=0) + 1, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _partition_offsets(segments: DataFrame) -> Column:
    """Return an array of each partition's start offset in the stream, indexed by ``part``."""
    sizes = dict(segments.groupBy("part").sum("n_ids").collect())
    ordered_sizes = (sizes.get(part, 0) for part in range(max(sizes, default=0)))
    return large_literal(list(accumulate(ordered_sizes, initial=0)), "array<bigint>")


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
