"""BPE encoding via a table of distinct words, and decoding via an id-to-piece lookup table.

A corpus has far fewer distinct words than total words. Each distinct word is assigned to one hash
bucket and encoded once, and its token ids are joined back to all its occurrences.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, size
from pyspark.sql.types import StructType

from txnrisk.functions.shared import CachedBroadcast
from txnrisk.llm.arrays import to_binary_array, get_string_buffers
from txnrisk.llm.texts import rebatch_by_bytes, text_slices
from txnrisk.llm.tokenizer import (
    BYTE_TO_UNICODE,
    TOKEN_ID,
    WordTokenizer,
    gather_token_ids,
)
from txnrisk.llm.word_chunks import Chunk, Columns, join_through_buckets, store_chunks

CHUNK_BYTES = 8 * 2**20


def encode_documents(
    documents: DataFrame,
    tokenizer_path: str,
    key: str = "doc_id",
    text: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
    decode: bool = False,
) -> DataFrame:
    """Return ``key``, ``n_tokens`` and ``token_ids`` for every row, including duplicates.

    ``token_ids`` holds packed little-endian uint32 values; ``to_id_array`` converts it to an array.
    A null or empty text has no ids, and a text larger than ``chunk_bytes`` gets its own chunk.
    Other columns are ignored, and empty input produces an empty result.

    If ``decode`` is set, the ids are also decoded as in ``decode_documents``, which avoids a second
    Python worker per task.
    """
    spark = documents.sparkSession
    word_tokenizer = WordTokenizer(tokenizer_path)
    tokenizer_bc = CachedBroadcast(spark, word_tokenizer)
    pieces_bc = CachedBroadcast(spark, PieceTable(word_tokenizer)) if decode else None
    texts = documents.select(
        col(key).alias("key"), col(text).cast("string").alias("text")
    )
    chunks = store_chunks(
        texts, lambda batch: tokenizer_bc.value.split(batch), chunk_bytes
    )
    word_count = chunks.agg(F.sum(size("words"))).first()[0] or 0

    def encode_words(distinct_words: Columns) -> Columns:
        return [tokenizer_bc.value.encode(*distinct_words)]

    def assemble_documents(chunk: Chunk, encoded_words: Columns) -> pa.Table:
        word_ids = encoded_words[0] if encoded_words else pa.array([], pa.binary())
        ids, offsets = gather_token_ids(word_ids, chunk.positions, chunk.offsets)
        ids = to_binary_array(ids, offsets).cast(pa.binary())
        decoded = [pieces_bc.value.decode(ids)] if decode else []
        columns = [chunk.documents.field("key"), np.diff(offsets), ids, *decoded]
        return pa.table(columns, names=schema.names)

    schema = (
        StructType([texts.schema["key"]])
        .add("n_tokens", "long")
        .add("token_ids", "binary")
    )
    if decode:
        schema.add("decoded", "string")
    encoded = join_through_buckets(
        chunks,
        word_count,
        lambda chunk: [chunk.words],
        encode_words,
        assemble_documents,
        schema,
    )
    return encoded.withColumnRenamed("key", key)


def decode_documents(
    encoded: DataFrame, tokenizer_path: str, ids: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into a ``decoded`` column, replacing any existing one.

    The id-to-piece table is only the size of the vocabulary, so it is broadcast and joined within
    each task, which preserves token order. Special tokens are kept and unknown ids are skipped.
    Null or empty ids decode to an empty string, and invalid UTF-8 is replaced with U+FFFD.
    """
    pieces_bc = CachedBroadcast(
        encoded.sparkSession, PieceTable(WordTokenizer(tokenizer_path))
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, ids):
            yield batch.append_column("decoded", pieces_bc.value.decode(batch[ids]))

    df = encoded.drop("decoded")
    return df.mapInArrow(
        decode_batches, StructType(list(df.schema)).add("decoded", "string")
    )


def to_id_array(ids: Column | str) -> Column:
    """Convert a binary column of token ids to an integer array. Null becomes an empty array."""

    @arrow_udf("array<int>")
    def token_id_array(packed: pa.Array) -> pa.Array:
        data, offsets = get_string_buffers(packed)
        return pa.ListArray.from_arrays(offsets // TOKEN_ID.itemsize, data.view("<i4"))

    return token_id_array(ids)


class PieceTable:
    """Id-to-piece lookup table, used as the build side of a map-side join."""

    def __init__(self, tokenizer: WordTokenizer):
        self._rows = _build_piece_batch(tokenizer)
        self._separator = pa.scalar(
            b"" if tokenizer.decoder else b" ", pa.large_binary()
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [self._join(ids[row_slice]) for row_slice in text_slices(ids)]
        )

    def _join(self, ids: pa.Array) -> pa.Array:
        data, offsets = get_string_buffers(ids)
        offsets = offsets // TOKEN_ID.itemsize
        piece_indices = pc.index_in(data.view(TOKEN_ID), self._rows["id"])
        unknown = (
            pc.indices_nonzero(piece_indices.is_null()).to_numpy().astype(np.int64)
        )
        pieces = self._rows["piece"].take(piece_indices.drop_null())
        by_row = pa.LargeListArray.from_arrays(
            offsets - np.searchsorted(unknown, offsets), pieces
        )
        raw_texts = pc.binary_join(by_row, self._separator).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )


def _build_piece_batch(tokenizer: WordTokenizer) -> pa.RecordBatch:
    """Build a record batch that maps each token id to its decoded bytes."""
    vocabulary = tokenizer.vocabulary
    if tokenizer.decoder is None:
        pieces = [piece.encode() for piece in vocabulary]
    elif tokenizer.decoder == "ByteLevel":
        byte_map = {character: byte for byte, character in enumerate(BYTE_TO_UNICODE)}
        pieces = [
            (
                bytes(map(byte_map.get, piece))
                if set(piece) <= byte_map.keys()
                else piece.encode()
            )
            for piece in vocabulary
        ]
    else:
        raise ValueError(
            f"Cannot decode piece by piece with a {tokenizer.decoder} decoder"
        )
    ids = pa.array(vocabulary.values(), pa.uint32())
    return pa.record_batch({"id": ids, "piece": pa.array(pieces, pa.large_binary())})
