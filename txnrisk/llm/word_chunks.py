"""Join every word of a corpus with a lookup table that is too large to broadcast.

Shuffling one row per word would move many times the corpus size and skew on common words like
"the". Instead, texts are stored in dictionary-encoded chunks: the distinct words, plus a word index
for each position. Only a chunk's distinct keys are shuffled. They go to hash buckets, which
deduplicate keys across chunks and send back the lookup results. The chunks are bucketed on disk,
so the positions are never shuffled.

Each bucket's fan-in is bounded, so even a word that occurs in every chunk cannot create a large
group. When the chunk count exceeds that limit, each block of chunks gets its own buckets, which
merge their keys and forward them to the next level.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.types import ArrayType, StructType

from txnrisk.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_singleton_list_array,
    pack,
    get_string_buffers,
    run_offsets,
    hash_strings,
    unpack,
)
from txnrisk.llm.texts import rebatch_by_bytes, text_slices
from txnrisk.sources.workspace import ScratchTable

# Equal-length columns, each of type binary or uint64.
Columns = list[pa.Array]

Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

KEYS_PER_BUCKET = 500_000
SENDERS_PER_BUCKET = 2_048

# Parquet options for multi-megabyte rows, which would otherwise be buffered 100 at a time.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

# Chunks and buckets are addressed by (block, bucket), with bucket 0 for a chunk. A request and its
# reply both carry the requester's address and the target bucket.
ROUTING_COLUMNS = ["block", "bucket"]
MESSAGE_TYPE = pa.list_(pa.list_(pa.binary()))
ENVELOPE_SCHEMA = (
    "block bigint, bucket bigint, message array<array<binary>>, to_bucket bigint"
)


@dataclass(frozen=True)
class Chunk:
    """A batch of dictionary-encoded documents.

    Document ``i`` is ``words[positions[offsets[i]:offsets[i + 1]]]``.
    """

    documents: pa.StructArray
    words: pa.Array
    positions: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, chunk_row: pa.Table | pa.RecordBatch) -> "Chunk":
        positions, lengths = (
            unpack(chunk_row[name][0].as_py()) for name in ("positions", "lengths")
        )
        documents = chunk_row["documents"][0].values
        words = chunk_row["words"][0].values
        return cls(documents, words, positions, lengths_to_offsets(lengths))


def store_chunks(
    documents_df: DataFrame, splitter: Splitter, chunk_bytes: int
) -> DataFrame:
    """Split the ``text`` column into words and store one row per chunk of whole documents.

    The remaining columns and ``n_words`` are stored in the chunk's ``documents`` column.
    """
    document_schema = StructType(documents_df.drop("text").schema.fields).add(
        "n_words", "long"
    )
    schema = StructType.fromDDL("words array<binary>, positions binary, lengths binary")
    schema.add("documents", ArrayType(document_schema))

    def to_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", chunk_bytes):
            parts = [
                splitter(batch["text"][text_slice])
                for text_slice in text_slices(batch["text"])
            ]
            words = pa.concat_arrays([words for words, _ in parts]).dictionary_encode()
            lengths = np.concatenate([np.diff(offsets) for _, offsets in parts])
            metadata = batch.drop_columns("text").append_column(
                "n_words", pa.array(lengths)
            )
            yield pa.record_batch(
                {
                    "words": to_singleton_list_array(
                        words.dictionary.cast(pa.binary())
                    ),
                    "positions": [pack(words.indices.to_numpy())],
                    "lengths": [pack(lengths)],
                    "documents": to_singleton_list_array(metadata.to_struct_array()),
                }
            )

    chunks_df = documents_df.mapInArrow(to_chunks, schema)
    indexed_df = chunks_df.withColumn("block", monotonically_increasing_id())
    table = ScratchTable(
        indexed_df, bucket_by="block", compression="zstd", **LARGE_ROW_PARQUET_OPTIONS
    )
    return table.scoped().rows


def join_through_buckets(
    chunks_df: DataFrame,
    key_count: int,
    extract_keys: Callable[[Chunk], Columns],
    lookup: Callable[[Columns], Columns],
    finalize: Callable[[Chunk, Columns], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Look up each distinct key in the corpus once and join the results back to the chunks.

    ``extract_keys`` returns a chunk's distinct keys, followed by any count columns. ``key_count``
    is the approximate number of such keys, summed over all chunks. ``lookup`` receives a subset of
    the corpus's distinct keys with their summed counts. ``finalize`` receives a chunk and the
    lookup results for its keys, or no columns if the chunk has no keys.
    """

    def build_chunk_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk_row in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            yield from _build_requests(
                chunk_row, extract_keys(Chunk.of(chunk_row)), num_buckets
            ).to_batches()

    def finalize_chunk(chunk_row: pa.Table, replies: pa.Table) -> pa.Table:
        chunk = Chunk.of(chunk_row)
        return finalize(
            chunk, _align_replies(extract_keys(chunk)[0], replies, num_buckets)
        )

    num_chunks = max(1, chunks_df.count())
    num_blocks = math.ceil(num_chunks / SENDERS_PER_BUCKET)
    num_cores = chunks_df.sparkSession.sparkContext.defaultParallelism
    num_buckets = math.ceil(
        max(key_count / KEYS_PER_BUCKET, min(num_cores, 4 * num_chunks)) / num_blocks
    )
    requests_df = chunks_df.withColumn("bucket", lit(0)).mapInArrow(
        build_chunk_requests, ENVELOPE_SCHEMA
    )
    grouped_replies = _compute_replies(
        requests_df, num_blocks, num_buckets, lookup
    ).groupBy("block")
    return (
        _group_for_self_join(chunks_df, "block")
        .cogroup(grouped_replies)
        .applyInArrow(finalize_chunk, schema)
    )


def _compute_replies(
    requests_df: DataFrame,
    num_blocks: int,
    num_buckets: int,
    lookup: Callable[[Columns], Columns],
) -> DataFrame:
    """Compute the replies for a level of ``num_blocks`` blocks of ``num_buckets`` buckets each."""
    routed_df = requests_df.withColumn(
        "to_block", pmod(xxhash64("block"), lit(num_blocks))
    )
    num_parent_blocks = math.ceil(num_blocks / SENDERS_PER_BUCKET)
    # Use a multiple of num_buckets so each parent bucket gets keys from only one child bucket ID.
    num_parent_buckets = num_buckets * math.ceil(num_blocks / num_parent_blocks)

    def resolve_requests(requests: pa.Table) -> pa.Table:
        bucket = _BucketRequests(requests)
        return bucket.replies(lookup(bucket.merged))

    def forward_requests(requests: pa.Table) -> pa.Table:
        address = requests.select(["to_block", "to_bucket"]).rename_columns(
            ROUTING_COLUMNS
        )
        return _build_requests(
            address, _BucketRequests(requests).merged, num_parent_buckets
        )

    def relay_replies(requests: pa.Table, replies: pa.Table) -> pa.Table:
        bucket = _BucketRequests(requests)
        return bucket.replies(
            _align_replies(bucket.merged[0], replies, num_parent_buckets)
        )

    grouped_requests = routed_df.groupBy("to_block", "to_bucket")
    if num_blocks == 1:
        return grouped_requests.applyInArrow(resolve_requests, ENVELOPE_SCHEMA)
    forwarded_df = grouped_requests.applyInArrow(forward_requests, ENVELOPE_SCHEMA)
    parent_replies = _compute_replies(
        forwarded_df, num_parent_blocks, num_parent_buckets, lookup
    ).groupBy(ROUTING_COLUMNS)
    grouped_requests = _group_for_self_join(routed_df, "to_block", "to_bucket")
    return grouped_requests.cogroup(parent_replies).applyInArrow(
        relay_replies, ENVELOPE_SCHEMA
    )


class _BucketRequests:
    """The requests sent to one bucket. ``merged`` holds their distinct keys and summed counts."""

    def __init__(self, requests: pa.Table):
        self._received = requests.sort_by(
            [(name, "ascending") for name in ROUTING_COLUMNS]
        )
        (keys, *count_columns), self._offsets = _unpack_messages(
            self._received["message"]
        )
        keys = keys.dictionary_encode()
        self._places = keys.indices
        totals = (
            np.bincount(self._places, counts).astype(np.uint64)
            for counts in count_columns
        )
        self.merged = [keys.dictionary, *map(pa.array, totals)]

    def replies(self, results: Columns) -> pa.Table:
        messages = _pack_messages(
            [column.take(self._places) for column in results], self._offsets
        )
        replies = self._received.select(ROUTING_COLUMNS).append_column(
            "message", messages
        )
        return replies.append_column("to_bucket", self._received["to_bucket"])


def _build_requests(
    sender: pa.Table | pa.RecordBatch, columns: Columns, num_buckets: int
) -> pa.Table:
    """Hash-partition the keys and build one request row per non-empty bucket."""
    order, bucket_ids = _sort_by_bucket(columns[0], num_buckets)
    offsets = run_offsets(bucket_ids)
    address = {
        name: np.full(len(offsets) - 1, sender[name][0].as_py())
        for name in ROUTING_COLUMNS
    }
    messages = _pack_messages([column.take(order) for column in columns], offsets)
    return pa.table(
        address | {"message": messages, "to_bucket": bucket_ids[offsets[:-1]]}
    )


def _align_replies(keys: pa.Array, replies: pa.Table, num_buckets: int) -> Columns:
    """Unpack one sender's replies and reorder them to match its keys."""
    indices = pc.inverse_permutation(_sort_by_bucket(keys, num_buckets)[0])
    return [
        column.take(indices)
        for column in _unpack_messages(replies.sort_by("to_bucket")["message"])[0]
    ]


def _sort_by_bucket(keys: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys by bucket, and the sorted bucket IDs.

    Integer keys are treated as already hashed.
    """
    hashes = keys.to_numpy() if pa.types.is_integer(keys.type) else hash_strings(keys)
    bucket_ids = (hashes % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    return order, bucket_ids[order].astype(np.int64)


def _pack_messages(columns: Columns, offsets: np.ndarray) -> pa.Array:
    """Serialize the columns into one message per row range in ``offsets``."""

    def encode_column(column: pa.Array) -> list[bytes]:
        if pa.types.is_integer(column.type):
            return [pack(column.to_numpy())]
        data, value_offsets = get_string_buffers(column)
        # Binary values that may hold 32-bit integers, such as token IDs, compress better as uint32.
        item_size = 1 if (value_offsets % 4).any() else 4
        return [
            pack(np.diff(value_offsets)),
            bytes([item_size]),
            pack(data.view(f"<u{item_size}")),
        ]

    spans = pairwise(offsets)
    return pa.array(
        [
            [encode_column(column[start:end]) for column in columns]
            for start, end in spans
        ],
        MESSAGE_TYPE,
    )


def _unpack_messages(messages: pa.ChunkedArray) -> tuple[Columns, np.ndarray]:
    """Deserialize the messages into concatenated columns and per-message row offsets."""

    def decode_column(
        packed_ints: bytes, item_size: bytes = b"", data: bytes = b""
    ) -> pa.Array:
        if not item_size:
            return pa.array(unpack(packed_ints).astype(np.uint64))
        values = unpack(data).astype(f"<u{item_size[0]}").view(np.uint8)
        return to_binary_array(values, lengths_to_offsets(unpack(packed_ints)))

    decoded = [
        [decode_column(*parts) for parts in message] for message in messages.to_pylist()
    ]
    return [*map(pa.concat_arrays, zip(*decoded))], lengths_to_offsets(
        [len(first) for first, *_ in decoded]
    )


def _group_for_self_join(df: DataFrame, *group_cols: str) -> GroupedData:
    """Group with fresh column IDs to avoid an ambiguous self-join with data derived from ``df``."""
    return df.toDF(*df.columns).groupBy(*group_cols)
