import math
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import collect_sorted, documents, make_mixed_texts, table
from tests.support import assert_same_rows, get_physical_plan, run_sql
from txnrisk.llm.decontamination import find_leaks, remove_leaks
from txnrisk.llm.queries import benchmark_leaks
from txnrisk.llm.queries_sql import BENCHMARK_LEAKS
from txnrisk.llm.suffix_automaton import SuffixAutomaton

QUESTION = "Which river flows through the old town of Örebro in May, and why?"


def make_benchmark_items(spark, items: list[tuple]):
    item_ids = [item_id for item_id, _ in items]
    texts = [text for _, text in items]
    return table(
        spark, item_id=pa.array(item_ids, pa.int64()), text=pa.array(texts, pa.string())
    )


def tokenize(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force_leaks(
    text: str | None, items: list[tuple], min_words: int, min_coverage: float
) -> tuple:
    words = tokenize(text)
    hit_positions = set()
    leaked_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        n = min(min_words, math.ceil(min_coverage * len(item)))
        ngrams = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} - {()}
        for i in (i for i in range(len(words)) if tuple(words[i : i + n]) in ngrams):
            hit_positions.update(range(i, i + n))
            leaked_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in leaked_ids - {None}),
    )


@settings(deadline=None, database=None)
@given(
    sequences=st.lists(st.text("abc", max_size=12), max_size=5), text=st.text("abcd")
)
def test_automaton_finds_longest_match_at_every_token(sequences, text):
    def longest_match_length(end: int) -> int:
        suffix_matches = [
            any(text[start:end] in sequence for sequence in sequences)
            for start in range(end)
        ]
        return sum(suffix_matches)

    automaton = SuffixAutomaton([sequence.encode() for sequence in sequences])
    lengths = [length for _, length in automaton.walk(text.encode())]
    assert lengths == [longest_match_length(end) for end in range(1, len(text) + 1)]


@pytest.mark.parametrize("min_words, coverage, size", [(10, 1.0, 10**6), (6, 0.6, 300)])
def test_leaks_match_brute_force(spark, min_words, coverage, size):
    rng = random.Random(3)

    def make_random_text(n_words: int) -> str:
        return "".join(
            rng.choice("abBé") + rng.choice([" ", ", ", "\n"]) for _ in range(n_words)
        )

    items = [
        (item_id, make_random_text(rng.choice([5, 7, 9, 10, 25])))
        for item_id in range(20)
    ]
    items += [
        (20, None),
        (21, "?!"),
        (22, "ONE"),
        (None, "two words"),
        items[0],
        (3, make_random_text(6)),
    ]
    texts = [
        *make_mixed_texts(),
        *(make_random_text(300) for _ in range(20)),
        *(text for _, text in items),
    ]
    docs = documents(spark, texts, "spans", "n_hit")
    limits = {"min_words": min_words, "min_coverage": coverage, "automaton_bytes": size}
    actual = collect_sorted(
        find_leaks(docs, make_benchmark_items(spark, items), **limits)
    )
    for row, text in zip(actual, texts, strict=True):
        hit_positions = [
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        ]
        expected = brute_force_leaks(text, items, min_words, coverage)
        assert (row["n_words"], hit_positions, row["item_ids"]) == expected and row[
            "n_hit"
        ] == len(hit_positions)


def test_removes_leaks_and_preserves_other_data(spark):
    head, tail = QUESTION.split(" the ")
    texts = [
        f"Née: {QUESTION.upper().replace('ÖREBRO', 'Örebro')} End.",
        QUESTION,
        head,
        None,
    ]
    texts += [f"Start {head} {QUESTION} the {tail} stop"]
    docs = documents(spark, texts, "row", "clean_text").selectExpr("*", "-1L AS n")
    cleaned = remove_leaks(
        docs, make_benchmark_items(spark, [(1, QUESTION)]), length="n"
    )
    assert (
        cleaned.dtypes == docs.dtypes
        and get_physical_plan(cleaned).count("ArrowEvalPython") == 1
    )
    assert [
        (row["doc_id"], row["text"], row["n"]) for row in collect_sorted(cleaned)
    ] == [
        (0, "Née: ? End.", 11),
        (2, head, -1),
        (3, None, -1),
        (4, "Start ? stop", 12),
    ]


def test_removes_leaks_created_by_earlier_removals_with_one_or_many_automata(spark):
    items = make_benchmark_items(
        spark, [(1, "aa bb cc dd"), (2, "xx yy"), (3, "pp qq"), (4, "mm nn")]
    )
    texts = [
        "keep xx aa bb cc dd yy end",
        "a, pp mm aa bb xx yy cc dd nn qq; xx yy b",
        "yy xx",
    ]
    unsharded, sharded = (
        collect_sorted(find_leaks(documents(spark, texts), items, automaton_bytes=size))
        for size in (10**6, 13)
    )
    assert [row["clean_text"] for row in unsharded] == [
        "keep  end",
        "a, ;  b",
        None,
    ] and sharded == unsharded


def test_empty_tables(spark):
    assert (
        find_leaks(
            documents(spark, []), make_benchmark_items(spark, [(1, QUESTION)])
        ).collect()
        == []
    )
    (row,) = find_leaks(
        documents(spark, [QUESTION]), make_benchmark_items(spark, [])
    ).collect()
    assert (row.n_words, row.n_hit, row.item_ids, row.clean_text) == (13, 0, [], None)


def test_sample_corpus_leaks_match_sql_without_shuffle(spark, sample_dir):
    leaks = benchmark_leaks(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(leaks)
    assert_same_rows(leaks, run_sql(BENCHMARK_LEAKS, sample_dir))
