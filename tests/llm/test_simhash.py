import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    collect_sorted,
    documents,
    make_mixed_texts,
    generate_text,
    table,
)
from txnrisk.llm.components import connected_components
from txnrisk.llm.golay import GolayDecoder
from txnrisk.llm.simhash import (
    drop_near_duplicates,
    fuzzy_keys,
    group_fingerprints,
    near_duplicate_groups,
)


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def brute_force_components(fingerprints: list[int], max_distance: int = 4) -> list[int]:
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels = np.arange(len(values))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(values)).min(axis=1), labels
    ):
        labels = min_labels
    return labels.tolist()


def flip_bits(value: int, bits) -> int:
    return value ^ sum(1 << bit for bit in bits)


def to_int64(fingerprints: list[int]) -> np.ndarray:
    return np.array(fingerprints, np.uint64).view(np.int64)


def test_fingerprints_within_hamming_distance_four_share_a_key():
    rng, decoder = random.Random(1), GolayDecoder()
    segments = (range(23), range(23, 46), range(46, 64))
    for flip_counts in (
        counts for counts in product(range(5), repeat=3) if sum(counts) <= 4
    ):
        for _ in range(200):
            bits = [
                bit
                for segment, n in zip(segments, flip_counts)
                for bit in rng.sample(segment, n)
            ]
            fingerprint = rng.getrandbits(64)
            keys, row_indices = fuzzy_keys(
                to_int64([fingerprint, flip_bits(fingerprint, bits)]), decoder
            )
            assert set(keys[row_indices == 0]) & set(
                keys[row_indices == 1]
            ), flip_counts


def test_fingerprints_and_groups_match_reference_on_edge_cases(spark):
    long_text = generate_text(3_000, 5)
    texts = [
        *make_mixed_texts(),
        long_text,
        long_text.upper().replace(" ", " \n"),
        long_text + " and one more",
    ]
    actual = collect_sorted(
        near_duplicate_groups(documents(spark, texts, "fingerprint", "key", "node"))
    )
    expected = [reference_simhash(text) for text in texts]
    assert [row["fingerprint"] % 2**64 for row in actual] == expected
    assert [row["component_id"] for row in actual] == brute_force_components(expected)
    assert len({row["component_id"] for row in actual[-3:]}) == 1


@pytest.mark.parametrize("distance, block_rows", [(4, 8), (3, 10_000)])
def test_groups_match_brute_force(spark, distance, block_rows):
    rng = random.Random(2)
    base = rng.getrandbits(64)
    fingerprints = [
        flip_bits(base, rng.sample(range(64), rng.randint(0, 5))) for _ in range(200)
    ]
    for _ in range(300):
        fingerprints.append(
            flip_bits(
                fingerprints[-1], rng.sample(range(64), rng.choice([3, 4, 4, 4, 4, 5]))
            )
        )
    rng.shuffle(fingerprints)
    df = table(
        spark, doc_id=range(len(fingerprints)), fingerprint=to_int64(fingerprints)
    )
    actual = collect_sorted(group_fingerprints(df, "doc_id", distance, block_rows))
    assert [row["component_id"] for row in actual] == brute_force_components(
        fingerprints, distance
    )


def test_connected_components_on_path_and_star_graphs(spark, as_if_huge):
    edges = (
        [(n, n + 1) for n in range(10, 26)]
        + [(500, n) for n in range(100, 200)]
        + [(7, 7)]
    )
    src, dst = zip(*edges)
    parents = dict(connected_components(table(spark, a=src, b=dst)).collect())
    assert parents == dict.fromkeys(range(11, 27), 10) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    a, b = generate_text(50, 1), generate_text(50, 2)
    ids = [5, 3, 4, 4, None, 8, 9]
    texts = [a, a, b, b, a, None, " "]
    df = documents(spark, texts, "key", "row", "stays", ids=ids)
    deduped_df = drop_near_duplicates(df)
    assert deduped_df.columns == df.columns
    assert [row["doc_id"] for row in collect_sorted(deduped_df)] == [3, 4, 8, None]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_rejects_unsupported_distance(spark):
    with pytest.raises(ValueError, match="distance"):
        group_fingerprints(
            table(spark, doc_id=[1], fingerprint=pa.array([1])), "doc_id", 5
        )
