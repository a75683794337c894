"""Helpers for vectorized processing of a text column in chunks of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, inline_outer
from pyspark.sql.types import StructType

from txnrisk.llm.arrays import to_binary_array, lengths_to_offsets, iter_row_slices

SLICE_BYTES = 2 * 2**20

# Per-row overhead, so that empty texts also count toward the slice size.
ROW_BYTES = 64

IS_NOT_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def text_slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``target_bytes`` each, without splitting any text."""
    return iter_row_slices(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES),
        target_bytes,
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about ``target_bytes`` of ``column`` per batch, preserving order."""
    pending = None
    for batch in filter(len, batches):
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        *full_chunks, last_chunk = text_slices(rows[column], target_bytes)
        yield from (rows[chunk] for chunk in full_chunks)
        pending = rows[last_chunk]
    if pending is not None:
        yield pending


def with_text_measures(
    df: DataFrame,
    measure_fn: Callable[..., dict],
    schema: str,
    text: str,
    *extra_cols: Column
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``measure_fn`` to a text column.

    ``measure_fn`` receives a slice of the texts, with nulls as empty strings, and of any
    ``extra_cols``. It returns one array per new column. No other column leaves the JVM.
    """
    return_type = StructType.fromDDL(schema)
    names = return_type.names

    @arrow_udf(return_type)
    def measure_udf(texts: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        chunks = []
        for chunk in text_slices(texts):
            result = measure_fn(
                texts[chunk].fill_null(""), *(arr[chunk] for arr in extra_arrays)
            )
            chunks.append(
                pa.record_batch(
                    {name: result[name] for name in names}
                ).to_struct_array()
            )
        return pa.concat_arrays(chunks)

    passthrough_cols = [
        "`" + name.replace("`", "``") + "`" for name in df.drop(*names).columns
    ]
    # Wrap the UDF in a generator so it runs once even if a later filter uses one of its fields.
    return df.select(
        *passthrough_cols,
        inline_outer(array(measure_udf(col(text).cast("string"), *extra_cols)))
    )


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().lower(), np.uint8)


def split_words(
    data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray = IS_NOT_SPACE
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into words, defined as maximal runs of bytes where ``is_word_byte`` is true.

    Returns the words, the offsets of each text's words, and the byte offset of each word.
    """
    in_word = np.frombuffer(data.tobytes().translate(is_word_byte.tobytes()), bool)
    prev_in_word = np.concatenate([[False], in_word])
    prev_in_word[offsets] = False
    is_start = in_word & ~prev_in_word[:-1]
    starts = np.flatnonzero(is_start)
    word_data = data[in_word]
    words = to_binary_array(
        word_data, np.append(np.flatnonzero(is_start[in_word]), len(word_data))
    )
    return words, np.searchsorted(starts, offsets), starts
