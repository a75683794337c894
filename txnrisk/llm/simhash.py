"""Near-duplicate detection by SimHash (Charikar, 2002), with Golay-code fuzzy hashing.

A 64-bit fingerprint is split into two 23-bit segments and an 18-bit tail. Each segment decodes to
the indices of its nearby codewords, and two segments at most 2 bits apart share an index. If two
fingerprints differ in at most 4 bits, then by the pigeonhole principle

* both segments differ in at most 2 bits, and the fingerprints share a pair of indices; or
* one segment differs in at least 3 bits, and the other segment is equal; or
* one segment differs in 3 bits and the other in 1, and they share the latter's index and the tail.

Each case has its own type of bucket key, about 41 keys in total. Candidate pairs within a bucket
are verified by exact Hamming distance, so there are no false negatives or false positives.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    transform,
    xxhash64,
)

from txnrisk.llm.arrays import run_offsets
from txnrisk.llm.components import connected_components, merge_labels
from txnrisk.llm.golay import INDEX_BITS, WORD_BITS, GolayDecoder
from txnrisk.llm.texts import with_text_measures
from txnrisk.operators.skew import LookupTable, skew_safe_left_join
from txnrisk.sources.workspace import ScratchTable, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

SHINGLE_BATCH_SIZE = 2**15
EDGE_BATCH_SIZE = 2**18

# Skewed buckets are split into blocks across several tasks. Bucket sizes are estimated from this
# many sampled fingerprints per block, which affects load balancing but not the result.
BLOCK_ROWS = 32_768
SAMPLES_PER_BLOCK = 64


def with_fingerprints(
    documents: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace a ``fingerprint`` column with the 64-bit SimHash of each full text.

    Words are split on ASCII whitespace, with A to Z lowercased. A bit is 1 if it is set in the
    XXH64 of over half the shingles, duplicates included. A text shorter than ``shingle_words`` is
    one shingle, and a null or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> dict:
        hashes = [
            _fingerprint(raw, shingle_words)
            for raw in texts.cast(pa.binary()).to_pylist()
        ]
        return {"fingerprint": np.frombuffer(b"".join(hashes), np.int64)}

    return with_text_measures(
        documents, compute_fingerprints, "fingerprint bigint", text
    )


def near_duplicate_groups(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id`` (its group's smallest key).

    ``key`` is a unique integer column. Null and blank texts form one group, like any equal texts.
    Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    See ``group_fingerprints`` for null and duplicate keys.
    """
    texts = documents.select(col(key).alias("key"), col(text).alias("text"))
    fingerprints = with_fingerprints(texts, "text", shingle_words)
    return group_fingerprints(fingerprints, "key", max_distance).withColumnRenamed(
        "key", key
    )


def group_fingerprints(
    df: DataFrame,
    key: str,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster rows by fingerprint and return their ``key``, ``fingerprint`` and ``component_id``.

    Fingerprints are deduplicated, then linked if their Hamming distance is at most
    ``max_distance``. Rows with a null key are dropped. Duplicate rows are all returned, in the
    same group.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The keys find all links only up to a distance of {MAX_DISTANCE}"
        )
    keyed = df.select(col(key).cast("long").alias("key"), "fingerprint").dropna(
        subset="key"
    )
    staged = materialize(keyed)
    with ScratchTable(
        staged.groupBy("fingerprint").agg(F.min("key").alias("node"))
    ) as nodes:
        parents = connected_components(_links(nodes, max_distance, block_rows))
        components = nodes.join(parents, "node", "left").select(
            "fingerprint", coalesce("parent", "node").alias("component_id")
        )
        grouped = skew_safe_left_join(staged, components, ["fingerprint"])
    return grouped.withColumnRenamed("key", key)


def drop_near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest key in each near-duplicate group, with all its columns.

    If several rows share that key, only one is kept. Rows with a null key are always kept.
    """
    texts = documents.select(col(key).alias("key"), col(text).alias("text"))
    groups = near_duplicate_groups(texts, "key", "text", shingle_words, max_distance)
    key_stats = groups.groupBy("key").agg(
        bool_or(col("key") == col("component_id")).alias("stays"),
        count("*").alias("rows"),
    )
    # Join only the keys that need deduplication, which often avoids shuffling the texts.
    keyed = documents.select(
        col(key).cast("long").alias("key"), struct("*").alias("row")
    )
    duplicates = LookupTable(
        key_stats.filter("NOT stays OR rows > 1").drop("rows"), ["key"]
    )
    flagged = duplicates.attach_to(keyed)
    deduped = flagged.filter(col("stays").isNull()).select("row")
    if not duplicates.table.filter("stays").isEmpty():
        rows_by_key = flagged.filter("stays").groupBy("key")
        deduped = deduped.union(
            rows_by_key.agg(min_by("row", to_json("row"))).drop("key")
        )
    return deduped.select("row.*")


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    normalized = b" ".join(text.lower().split())
    spaces = np.flatnonzero(
        np.frombuffer(b" " + normalized + b" ", np.uint8) == ord(" ")
    )
    shingle_size = min(shingle_words, len(spaces) - 1)
    starts, ends = (
        (spaces[:-shingle_size], spaces[shingle_size:] - 1) if normalized else ((), ())
    )
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(starts), SHINGLE_BATCH_SIZE):
        chunk = slice(offset, offset + SHINGLE_BATCH_SIZE)
        spans = zip(starts[chunk].tolist(), ends[chunk].tolist())
        hashes = b"".join(
            [xxhash.xxh64_digest(normalized[a:b], HASH_SEED) for a, b in spans]
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return (
        np.packbits(2 * bit_counts > len(starts)).view(">i8").astype(np.int64).tobytes()
    )


def fuzzy_keys(
    fingerprints: np.ndarray, decoder: GolayDecoder
) -> tuple[np.ndarray, np.ndarray]:
    """Return all bucket keys and, for each key, the index of its fingerprint."""
    segments = [fingerprints >> shift & 2**WORD_BITS - 1 for shift in (0, WORD_BITS)]
    tail = (fingerprints >> 2 * WORD_BITS & 2 ** (64 - 2 * WORD_BITS) - 1)[:, None]
    first, second = map(decoder.nearby_codewords, segments)
    pairs = (first[:, :, None] << INDEX_BITS | second[:, None, :]).reshape(
        len(tail), -1
    )
    keys_by_type = [pairs, *(segment[:, None] for segment in segments)]
    keys_by_type += [tail << INDEX_BITS | first, tail << INDEX_BITS | second]
    # Keys built from the -1 padding stay negative and are filtered out.
    keys = np.hstack(
        [key_type << 32 | values for key_type, values in enumerate(keys_by_type)]
    )
    return keys[keys >= 0], np.nonzero(keys >= 0)[0]


def _with_bucket_keys(nodes: DataFrame) -> DataFrame:
    decoder = GolayDecoder()

    def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            keys, row_indices = fuzzy_keys(batch["fingerprint"].to_numpy(), decoder)
            yield batch.take(row_indices).append_column("bucket", pa.array(keys))

    return nodes.mapInArrow(
        explode_keys, "fingerprint bigint, node bigint, bucket bigint"
    )


def _links(nodes: DataFrame, max_distance: int, block_rows: int) -> DataFrame:
    """Return edges with the same connectivity as all close pairs, but fewer than one per key."""
    stride = max(1, block_rows // SAMPLES_PER_BLOCK)
    sampled = _with_bucket_keys(
        nodes.filter(pmod(xxhash64("fingerprint"), lit(stride)) == 0)
    )
    n_blocks = ceil(count("*") * stride / block_rows).cast("int").alias("blocks")
    skewed_buckets = sampled.groupBy("bucket").agg(n_blocks).filter("blocks > 2")

    # Hash-partition each skewed bucket into blocks and compare each block pair in its own tile.
    block = pmod(F.hash("node"), col("blocks"))
    others = array_remove(sequence(lit(0), col("blocks") - 1), block)
    tiles = transform(
        others,
        lambda other: least(block, other) * col("blocks") + greatest(block, other),
    )
    tiled = skew_safe_left_join(
        _with_bucket_keys(nodes), skewed_buckets, ["bucket"]
    ).select(
        "bucket",
        explode(coalesce(tiles, lit([0]))).alias("tile"),
        "node",
        "fingerprint",
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, offsets in _align_batches_to_tiles(batches):
            node_ids, node_idx = np.unique(rows["node"].to_numpy(), return_inverse=True)
            labels = np.arange(len(node_ids))
            for left, right in _find_close_pairs(
                rows["fingerprint"].to_numpy(), offsets, max_distance
            ):
                labels = merge_labels(labels, node_idx[left], node_idx[right])
            linked = labels != np.arange(len(node_ids))
            yield pa.record_batch(
                {"node": node_ids[linked], "parent": node_ids[labels[linked]]}
            )

    partitioned = tiled.repartition("bucket", "tile").sortWithinPartitions(
        "bucket", "tile"
    )
    return partitioned.mapInArrow(verify_candidates, "node bigint, parent bigint")


def _align_batches_to_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows on tile boundaries, yielding each batch with its tile offsets."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        offsets = run_offsets(rows["bucket"].to_numpy(), rows["tile"].to_numpy())[:-1]
        yield rows[: offsets[-1]], offsets
        pending = [rows[offsets[-1] :]]
    yield from ((rows, np.array([0, len(rows)])) for rows in pending)


def _find_close_pairs(
    fingerprints: np.ndarray, offsets: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of same-tile fingerprints within ``max_distance``, in bounded batches.

    Tiles of equal size form the rows of a matrix, which is compared with itself at every shift.
    """
    sizes = np.diff(offsets)
    pairs, n_pairs = [], 0
    for size in np.unique(sizes):
        positions = offsets[:-1][sizes == size, None] + np.arange(size)
        tiles = fingerprints.view(np.uint64)[positions]
        for shift in range(1, size):
            is_close = (
                np.bitwise_count(tiles[:, shift:] ^ tiles[:, :-shift]) <= max_distance
            )
            if len(left := positions[:, :-shift][is_close]):
                pairs.append([left, left + shift])
                n_pairs += len(left)
            if n_pairs >= EDGE_BATCH_SIZE:
                yield np.hstack(pairs)
                pairs, n_pairs = [], 0
    if pairs:
        yield np.hstack(pairs)
