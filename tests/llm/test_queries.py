"""Test the built-in corpus queries against Python references on sample and synthetic edge cases."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS
from txnrisk.llm import queries
from txnrisk.llm.tables import DOCUMENTS
from txnrisk.llm.tokenizer import BYTE_BPE, WORD_BPE, resolve_tokenizer_path


@pytest.fixture(scope="module")
def folder(sample_dir, tmp_path_factory):
    edge_cases = pa.table(
        {"doc_id": range(-len(EDGE_CASE_TEXTS), 0), "text": EDGE_CASE_TEXTS}
    )
    sample = pq.read_table(DOCUMENTS.path(sample_dir))
    corpus = pa.concat_tables([sample, edge_cases], promote_options="default")
    folder = tmp_path_factory.mktemp("corpus")
    pq.write_table(corpus, DOCUMENTS.path(folder))
    return folder


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    rows = pq.read_table(DOCUMENTS.path(folder)).sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def reference_encode(
    tokenizer_name: str, texts: dict[int, str]
) -> tuple[Tokenizer, list[list[int]]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return tokenizer, [encoding.ids for encoding in encodings]


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        int(2 * (hashes >> bit & 1).sum() > len(hashes)) << bit for bit in range(64)
    )


def test_token_file_index_returns_document_offsets_and_checksums(spark, folder, texts):
    sequences_with_eos = [[*ids, 0] for ids in reference_encode(BYTE_BPE, texts)[1]]
    offsets = accumulate(map(len, sequences_with_eos), initial=0)
    expected = list(
        zip(
            texts,
            offsets,
            map(len, sequences_with_eos),
            map(zlib.crc32, map(packed, sequences_with_eos)),
        )
    )
    assert sorted(queries.token_file_index(spark, folder).collect()) == expected


def test_bpe_round_trip_returns_digests_of_ids_and_decoded_texts(spark, folder, texts):
    tokenizer, sequences = reference_encode(WORD_BPE, texts)
    expected = [
        (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(payload).hexdigest()
                for payload in (packed(ids), text.encode())
            ),
        )
        for doc_id, ids, text in zip(
            texts, sequences, tokenizer.decode_batch(sequences, False)
        )
    ]
    assert sorted(queries.bpe_round_trip(spark, folder).collect()) == expected


def test_token_lengths_flag_documents_exceeding_context_window(spark, folder, texts):
    lengths = zip(texts.items(), map(len, reference_encode(BYTE_BPE, texts)[1]))
    expected = [
        (doc_id, len(text.encode()), n, n > 512) for (doc_id, text), n in lengths
    ]
    assert sorted(queries.token_lengths(spark, folder).collect()) == expected


def test_duplicate_groups_match_simhash_connected_components(spark, folder, texts):
    fingerprints = np.array(list(map(fingerprint, texts.values())), np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    group_ids = np.array(list(texts))
    while (
        group_ids
        != (min_ids := np.where(adjacency, group_ids, group_ids.max()).min(axis=1))
    ).any():
        group_ids = min_ids
    expected = list(
        zip(texts, (f"{simhash:016x}" for simhash in fingerprints), group_ids)
    )
    assert sorted(queries.duplicate_groups(spark, folder).collect()) == expected


def test_language_predictions_hold_out_one_fifth_by_doc_id_checksum(
    spark, folder, texts
):
    predictions = sorted(queries.language_predictions(spark, folder).collect())
    expected = [(doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in texts]
    assert [row[:2] for row in predictions] == expected
    for row, text in zip(predictions, texts.values()):
        assert (row.lang_pred != "und") == any(
            map(str.isalpha, text)
        ) and 0 <= row.score <= 1
