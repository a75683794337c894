"""All tokenization code must match the ``tokenizers`` library applied to whole texts."""

import json
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import collect_sorted, documents, make_mixed_texts, table
from tests.support import get_physical_plan
from txnrisk.llm.bpe import decode_documents, encode_documents, to_id_array
from txnrisk.llm.huffman import HuffmanCode, compute_code_lengths
from txnrisk.llm.token_counts import _build_token_count_table, count_tokens
from txnrisk.llm.token_files import read_token_files, write_token_files
from txnrisk.llm.tokenizer import (
    BYTE_BPE,
    WORD_BPE,
    WordTokenizer,
    gather_token_ids,
    resolve_tokenizer_path,
)
from txnrisk.llm.word_table import WordTable

FRAGMENTS = [
    *"aZ1!'s \n\t\x1c\u00a0\u2003\u0085é\u0301日€Σ",
    "  ",
    "'ll",
    "<|endoftext|>",
    "<|",
]
SHORT_TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12
).map("".join)


@pytest.fixture(scope="module", params=[BYTE_BPE, WORD_BPE])
def path(request) -> str:
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path) -> Tokenizer:
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def wordwise(path) -> WordTokenizer:
    return WordTokenizer(path)


def reference_token_ids(tokenizer: Tokenizer, texts: list) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def unpack_token_ids(row: dict) -> list[int]:
    return np.frombuffer(row["token_ids"], "<u4").tolist()


@settings(max_examples=500, deadline=None, database=None)
@given(texts=st.lists(SHORT_TEXTS, min_size=1, max_size=5))
def test_per_word_encoding_matches_whole_text_encoding(wordwise, library, texts):
    words, offsets = wordwise.split(pa.array(texts))
    ids, offsets = gather_token_ids(
        wordwise.encode_cached(words), np.arange(len(words)), offsets
    )
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == reference_token_ids(library, texts)


def test_cache_overflow_does_not_change_token_ids(path, monkeypatch):
    monkeypatch.setattr("txnrisk.llm.tokenizer.CACHED_WORDS", 25)
    tokenizer = WordTokenizer(path)
    for n_words in (10, 20, 60, 15, 30, 30):
        words = pa.array(
            [f"w{n}".encode() * (n % 12 + 1) for n in range(n_words)], pa.large_binary()
        )
        assert tokenizer.encode_cached(words) == tokenizer.encode(words)


def test_rejects_position_dependent_tokenizer(tmp_path):
    config = json.loads(Path(resolve_tokenizer_path(BYTE_BPE)).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="word by word"):
        WordTokenizer(tmp_path / "other.json")


def test_encoding_and_decoding_match_reference(spark, path, library):
    texts = make_mixed_texts()
    df = documents(spark, texts, "key", "chunk", "n_words", "token_ids")
    encoded_df = encode_documents(df, path, chunk_bytes=3_000)
    assert (
        get_physical_plan(encoded_df).count("Exchange") == 2
    ), "only requests and replies are shuffled"
    decoded_df = decode_documents(
        encoded_df.withColumn("decoded", encoded_df.doc_id), path
    )
    actual = collect_sorted(decoded_df)
    expected = reference_token_ids(library, texts)
    assert [unpack_token_ids(row) for row in actual] == expected
    assert [row["n_tokens"] for row in actual] == [len(ids) for ids in expected]
    assert [row["decoded"] for row in actual] == library.decode_batch(expected, False)


def test_multi_level_encoding_matches_reference(spark, many_levels):
    texts = make_mixed_texts()
    path = resolve_tokenizer_path(WORD_BPE)
    actual = collect_sorted(
        encode_documents(documents(spark, texts), path, chunk_bytes=3_000, decode=True)
    )
    tokenizer = Tokenizer.from_file(path)
    expected = reference_token_ids(tokenizer, texts)
    assert [unpack_token_ids(row) for row in actual] == expected
    assert [row["decoded"] for row in actual] == tokenizer.decode_batch(expected, False)


@pytest.mark.parametrize("texts", [[], [None, ""], ["same", "same"]])
def test_encoding_preserves_rows_with_empty_text_or_null_keys(spark, texts):
    df = documents(spark, texts, ids=[None] * len(texts))
    actual = collect_sorted(encode_documents(df, resolve_tokenizer_path(WORD_BPE)))
    assert [row["n_tokens"] for row in actual] == [int(bool(text)) for text in texts]


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark, path, library):
    sequences = [[60_000, 65, 2**31 - 1, 66], [], [127], [60_000], [65, 127, 102]]
    packed = [np.array(ids, "<u4").tobytes() for ids in sequences] + [None]
    df = table(spark, 1, doc_id=range(len(packed)), token_ids=packed)
    actual = collect_sorted(
        decode_documents(df, path).withColumn("ids", to_id_array("token_ids"))
    )
    assert [row["decoded"] for row in actual] == [
        *library.decode_batch(sequences, False),
        "",
    ]
    assert [row["ids"] for row in actual] == [*sequences, []]


def test_decoding_preserves_long_and_duplicate_rows_without_shuffle(
    spark, path, library
):
    long_ids = np.random.default_rng(0).integers(0, 49_000, 600_000).tolist()
    sequences = [long_ids[:5], long_ids, [], long_ids[:5], long_ids[:5]]
    packed = [np.array(ids, "<u4").tobytes() for ids in sequences]
    conflicting_cols = dict.fromkeys(
        ["row", "ids", "id", "piece"], ["kept"] * len(packed)
    )
    decoded_df = decode_documents(
        table(spark, 1, token_ids=packed, **conflicting_cols), path
    )
    assert "hashpartitioning" not in get_physical_plan(decoded_df)
    texts = library.decode_batch(sequences, False)
    expected = [
        (ids, *["kept"] * len(conflicting_cols), text)
        for ids, text in zip(packed, texts)
    ]
    assert sorted(map(tuple, decoded_df.collect())) == sorted(expected)
    assert decode_documents(decoded_df.limit(0), path).collect() == []


@pytest.mark.parametrize("table_words", [0, 50])
def test_token_counts_are_exact_for_any_lookup_table_size(
    spark, path, library, table_words
):
    texts = make_mixed_texts()
    df = documents(spark, texts, "n_tokens", "a.b")
    counts_df = count_tokens(df, path, table_words=table_words)
    assert "Exchange" not in get_physical_plan(counts_df)
    assert counts_df.columns == ["doc_id", "text", "a.b", "n_bytes", "n_tokens"]
    actual = collect_sorted(counts_df)
    assert [row["n_tokens"] for row in actual] == list(
        map(len, reference_token_ids(library, texts))
    )
    assert [row["n_bytes"] for row in actual] == [
        len((text or "").encode()) for text in texts
    ]


def test_lookup_table_contains_known_and_vocab_words_without_corpus_scan(spark):
    path = resolve_tokenizer_path(BYTE_BPE)
    words = [" tanerokusa", " the", " people"]
    count_table = _build_token_count_table(WordTokenizer(path), words[:1], 2_000)
    expected = [len(Tokenizer.from_file(path).encode(word).ids) for word in words]
    assert count_table.look_up(pa.array([*words, " vimide"])).tolist() == [
        *expected,
        -1,
    ]
    count_tokens(spark.range(1).selectExpr("string(raise_error('read')) AS text"), path)


def test_count_tokens_handles_empty_input(spark):
    assert (
        count_tokens(documents(spark, []), resolve_tokenizer_path(BYTE_BPE)).collect()
        == []
    )


def test_word_table_lookup_requires_exact_match():
    words = [str(number).encode() for number in range(1_000)] + [
        b"a",
        b"a\0",
        b"x" * 23,
    ]
    word_table = WordTable(len(words))
    word_table.add(pa.array(words), np.arange(len(words)) % 100)
    assert word_table.look_up(pa.array(words)).tolist() == [
        n % 100 for n in range(len(words))
    ]
    assert set(word_table.look_up(pa.array([b"1000", b"a\0\0", b"x" * 24, b"\0"]))) == {
        -1
    }


@settings(deadline=None, database=None)
@given(
    counts=st.lists(st.integers(1, 500), min_size=2, max_size=6),
    max_bits=st.integers(3, 4),
)
def test_huffman_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts), max_bits).astype(int)
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    decodable = candidates[(0.5**candidates).sum(axis=1) <= 1]
    assert lengths.max() <= max_bits and (0.5**lengths).sum() == 1
    assert lengths @ counts == (decodable @ counts).min()


def test_huffman_codes_are_canonical():
    # With these lengths, the ids 0 to 4 have the codes 110, 0, none, 111 and 10.
    code = HuffmanCode(np.array([3, 1, 0, 3, 2], np.uint8))
    stream, checkpoints = code.encode([0, 1, 3, 4, 4], 2)
    assert stream == bytes([0b110_0_111_1, 0b0_10_00000]) and checkpoints.tolist() == [
        0,
        4,
        9,
    ]


@pytest.mark.parametrize("max_bits", [9, 24])
def test_huffman_blocks_decode_independently(max_bits):
    ids = np.random.default_rng(0).integers(0, 300, 5_003)
    code = HuffmanCode(
        compute_code_lengths((1.1 ** np.arange(300)).astype(np.int64), max_bits)
    )
    stream, checkpoints = code.encode(ids, 64)
    assert np.array_equal(code.decode(stream, checkpoints, 64, len(ids)), ids)
    assert np.array_equal(code.decode(stream, checkpoints[7:8], 64, 64), ids[448:512])


def test_token_files_store_ids_in_key_order(spark, tmp_path):
    texts = make_mixed_texts()
    path = resolve_tokenizer_path(BYTE_BPE)
    df = documents(
        spark, texts[::-1], "part", "start", ids=range(3 * len(texts), 0, -3)
    )
    output_dir = write_token_files(
        df, path, tmp_path, block_ids=16, segment_bytes=2_000
    )
    expected = [
        ids + [0] for ids in reference_token_ids(Tokenizer.from_file(path), texts)
    ]
    offsets = list(accumulate(map(len, expected), initial=0))

    actual = collect_sorted(read_token_files(spark, output_dir))
    assert [unpack_token_ids(row) for row in actual] == expected
    assert [row["start"] for row in actual] == offsets[:-1]
    range_df = read_token_files(
        spark, output_dir, start=offsets[20] - 1, stop=offsets[25]
    )
    assert collect_sorted(range_df) == actual[20:25]

    files = sorted(Path(output_dir, "segments.parquet").glob("*/*.parquet"))
    segments = pa.concat_tables(pq.ParquetFile(file).read() for file in files)
    assert sum(segments["keys"].to_pylist(), []) == [row["doc_id"] for row in actual]
    assert (
        sum(map(len, segments["bits"].to_pylist())) < offsets[-1]
    ), "under a byte per id"


@pytest.mark.parametrize("ids", [[], [None, 7, 7]])
def test_token_files_handle_empty_input_and_duplicate_or_null_keys(spark, ids):
    df = documents(spark, [None] * len(ids), ids=ids)
    output_dir = write_token_files(df, resolve_tokenizer_path(BYTE_BPE))
    actual = collect_sorted(read_token_files(spark, output_dir), "start")
    assert [(row["doc_id"], unpack_token_ids(row)) for row in actual] == [
        (key, [0]) for key in ids
    ]
