"""License scan tests. Documents are synthetic, with deliberately altered license notices."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import collect_sorted, documents, make_mixed_texts, generate_text
from tests.support import get_physical_plan
from txnrisk.llm.license_scan import WORD_PATTERN, scan_licenses
from txnrisk.llm.license_texts import BASE_PHRASES, FURTHER_PHRASES, NOTICES, Template
from txnrisk.llm.queries import license_mentions

MENTIONS = [
    "cc by nc",
    "CC-BY-NC cc by nc, cc by\ncc cc by nc",
    "Released UNDER the MIT License. Apache License, Version 2.0; under the MIT license",
    "under the mit licenses, under the the mit license, under the mit é license, CC BY NÇ",
    "under the mİt license under the mit",
    f"{generate_text(50_000, 1)} All rights reserved. GNU General Public License, version 3",
]


def tokenize(text):
    return re.findall(
        WORD_PATTERN, re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    )


def find_phrase_positions(phrases, words):
    return sorted(
        (start, label)
        for phrase, label in phrases.items()
        for phrase_words in [phrase.split()]
        for start, word in enumerate(words)
        if word == phrase_words[0]
        and words[start : start + len(phrase_words)] == phrase_words
    )


def word_edit_distance(left, right):
    row = range(len(right) + 1)
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_word != right_word),
                )
            )
    return row[-1]


def min_span_edit_distance(words, template):
    row = range(len(template) + 1)
    min_distance = row[-1]
    for word in words:
        prev_row, row = row, [0]
        for j, template_word in enumerate(template):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (word != template_word),
                )
            )
        min_distance = min(min_distance, row[-1])
    return min_distance


def scan_notices(spark, texts):
    rows = collect_sorted(scan_licenses(documents(spark, texts)))
    return [
        [x for x in row["licenses"] if x["name"].endswith("notice")] for row in rows
    ]


def test_finds_all_phrase_occurrences(spark, sample_dir, tmp_path):
    sample = pq.read_table(f"{sample_dir}/documents.parquet")
    texts = [*MENTIONS, *make_mixed_texts()]
    edge_cases = pa.table({"doc_id": range(-len(texts), 0), "text": texts})
    corpus = pa.concat_tables([sample, edge_cases], promote_options="default").sort_by(
        "doc_id"
    )
    pq.write_table(corpus, tmp_path / "documents.parquet")

    actual = collect_sorted(license_mentions(spark, tmp_path))
    for row, text in zip(actual, corpus["text"].to_pylist(), strict=True):
        words = tokenize(text)
        base_hits, extra_hits = find_phrase_positions(
            BASE_PHRASES, words
        ), find_phrase_positions(FURTHER_PHRASES, words)
        hit_bounds = (base_hits[0][0], base_hits[-1][0]) if base_hits else (None, None)
        labels = [
            ",".join(sorted({label for _, label in hits}))
            for hits in (base_hits, base_hits + extra_hits)
        ]
        assert list(row.values())[1:] == [
            len(words),
            len(base_hits),
            *hit_bounds,
            *labels,
            bool(labels[1]),
        ]


def test_distinguishes_similar_notices_and_consecutive_copies(spark):
    texts = [
        f"{generate_text(7, 1)} {text} {text.upper()} {generate_text(9, 2)}"
        for text in NOTICES.values()
    ]
    for (label, text), matches in zip(NOTICES.items(), scan_notices(spark, texts)):
        n_words = len(tokenize(text))
        spans = [(7, 7 + n_words, label, 1), (7 + n_words, 7 + 2 * n_words, label, 1)]
        assert [
            (x["start"], x["end"], x["label"], x["similarity"]) for x in matches
        ] == spans


def test_edited_notices_match_across_diagonals_and_score_by_edit_distance(
    spark, at_any_size
):
    rng = random.Random(3)
    original = tokenize(NOTICES["mit"])
    texts = []
    for seed in range(30):
        words = list(original)
        for pos in sorted(rng.sample(range(5, len(words) - 6), 4), reverse=True):
            words[pos : pos + rng.randint(0, 2)] = generate_text(
                rng.randint(0, 3), seed
            ).split()
        texts.append(
            " ".join([generate_text(20, seed), *words, generate_text(20, -seed)])
        )
    for text, (match,) in zip(texts, scan_notices(spark, texts)):
        span = tokenize(text)[20:-20]
        assert (match["label"], match["start"], match["end"]) == (
            "mit",
            20,
            20 + len(span),
        )
        assert match["similarity"] == pytest.approx(
            1 - word_edit_distance(span, original) / len(original)
        )


def test_similarity_uses_min_span_edit_distance_for_edits_at_any_position(spark):
    rng = random.Random(5)
    original = [f"w{pos}" for pos in range(20)]
    texts = []
    for _ in range(400):
        words = list(original)
        for pos in sorted(rng.sample(range(20), rng.randint(1, 6)), reverse=True):
            words[pos : pos + 1] = rng.choice([[], ["x"], ["x", words[pos]]])
        texts.append(
            " ".join(["y"] * rng.choice([0, 1, 30]) + words + ["y"] * rng.randint(0, 2))
        )

    templates = [Template("own", "x", " ".join(original))]
    for text, row in zip(
        texts,
        collect_sorted(scan_licenses(documents(spark, texts), templates)),
        strict=True,
    ):
        distance = min_span_edit_distance(text.split(), original)
        assert len(row["licenses"]) == (distance <= 4), text
        for match in row["licenses"]:
            assert match["similarity"] == pytest.approx(1 - distance / 20)
            assert (
                word_edit_distance(
                    text.split()[match["start"] : match["end"]], original
                )
                == distance
            )


def test_adjacent_notices_can_overlap_on_word_outside_matching_ngrams(spark):
    first = "a b c d e f g h i shared"
    second = "shared k l m n o p q r s"
    templates = [Template("first", "x", first), Template("second", "y", second)]
    docs = documents(spark, ["a b c d e f g h edit shared edit l m n o p q r s"])
    matches = scan_licenses(docs, templates).first().licenses
    assert [(x.start, x.end, x.similarity) for x in matches] == [
        (0, 10, 0.9),
        (9, 19, 0.9),
    ]


def test_repeated_notice_phrases_do_not_mask_or_merge_matches(spark):
    texts, expected = [], []
    for label, notice in NOTICES.items():
        words = tokenize(notice)
        for phrase in (words[:4], words[-4:], words[:3] + words[-3:]):
            padding = phrase * 500
            texts.append(" ".join(padding + words + padding + words + padding))
            starts = (len(padding), 2 * len(padding) + len(words))
            expected.append([(start, start + len(words), label, 1) for start in starts])
    for spans, matches in zip(expected, scan_notices(spark, texts), strict=True):
        assert [
            (x["start"], x["end"], x["label"], x["similarity"]) for x in matches
        ] == spans


def test_rejects_reordered_or_truncated_notices_despite_matching_ngrams(spark):
    words = tokenize(NOTICES["mit"])
    chunks = [" ".join(words[start : start + 6]) for start in range(0, len(words), 6)]
    swapped = [chunk for pair in zip(chunks[1::2], chunks[::2]) for chunk in pair]
    assert scan_notices(spark, [" ".join(swapped), " ".join(words[:40])]) == [[], []]


def test_handles_duplicates_null_keys_column_collisions_and_custom_templates(spark):
    texts = ["a a a a", "a a a a", "a a", "A-A-A", None]
    templates = [Template("own", "x", "a a a", True)]
    docs = documents(
        spark, texts, "words", "key", "licenses", ids=[1, 1, 1, None, None]
    )
    actual = [
        (r.doc_id, r.n_words, len(r.licenses))
        for r in scan_licenses(docs, templates).collect()
    ]
    assert len(actual) == 4 and set(actual) == {
        (1, 4, 2),
        (1, 2, 0),
        (None, 3, 1),
        (None, 0, 0),
    }
    assert scan_licenses(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(docs, [Template("short", "x", "two words")])


def test_plan_has_single_file_scan_and_no_python_udfs(spark, sample_dir):
    plan = get_physical_plan(license_mentions(spark, sample_dir))
    assert plan.count("FileScan") == 1 and plan.count("Exchange hashpartitioning") == 2
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)
