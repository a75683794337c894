"""Detect and remove benchmark passages in training text without a shuffle.

The normalised test items are compiled into a suffix automaton, which is broadcast. Each document's
words are streamed through it to find the longest item passage ending at each word. A passage counts
as a leak if it meets a length threshold or covers enough of its item.
"""

import math
from array import array
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from txnrisk.functions.shared import CachedBroadcast
from txnrisk.llm.arrays import ranges, get_string_buffers, run_offsets
from txnrisk.llm.suffix_automaton import SuffixAutomaton
from txnrisk.llm.texts import ascii_lower, split_words, with_text_measures
from txnrisk.sources.workspace import ScratchTable, materialize

MIN_WORDS = 10
MIN_COVERAGE = 1.0

# Bytes of item text per automaton. At this size, an automaton uses a few hundred MB per worker.
AUTOMATON_BYTES = 24 * 2**20

# Words are runs of ASCII letters, ASCII digits and any non-ASCII characters.
IS_WORD_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
FINDINGS_SCHEMA = f"""
    n_words bigint, n_hit bigint, longest_match bigint, item_ids array<string>, spans {SPANS_TYPE},
    clean_text string"""


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    min_words: int = MIN_WORDS,
    min_coverage: float = MIN_COVERAGE,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Add columns describing each text's overlap with ``items``, replacing any of the same name.

    A leak is an item passage with at least ``min_words`` words, or at least the ``min_coverage``
    fraction of the item's words. Matching ignores ASCII case, punctuation and whitespace.

    * ``n_words`` and ``n_hit``: the total word count and the number of words inside leaks;
    * ``longest_match``: the length in words of the longest leaked passage;
    * ``item_ids``: the distinct keys of the leaked items, as sorted strings;
    * ``spans``: the ranges of matched words, zero-based with an exclusive ``end``;
    * ``clean_text``: the text with those spans removed, or null if there are none. Any new leak
      formed by the words around a removed span is removed too.

    Null and empty texts have no words, and long texts are never truncated. An item with a null key
    still matches but is not listed, duplicate items count once, and empty ``items`` match nothing.
    The result has exactly one row per input row. If the items exceed ``automaton_bytes``, they are
    sharded across several automata, which takes one pass per shard and gives the same result.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "A leak needs at least one word and a coverage above 0 and up to 1"
        )
    items = items.select(
        col(item_key).cast("string").alias("key"),
        col(item_text).cast("string").alias("text"),
    )
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "key", "text")) + 1)
    ).first()[0]
    n_shards = math.ceil((total_bytes or 1) / automaton_bytes)

    matchers = []
    for shard_id in range(n_shards):
        shard = items.filter(
            pmod(xxhash64("key", "text"), lit(n_shards)) == shard_id
        ).toArrow()
        matchers.append(
            CachedBroadcast(
                documents.sparkSession, LeakMatcher(shard, min_words, min_coverage)
            )
        )
    findings = _scan(documents, text, matchers)
    return (
        findings
        if n_shards == 1
        else _rescan_until_clean(materialize(findings), matchers)
    )


def remove_leaks(
    documents: DataFrame,
    items: DataFrame,
    text: str = "text",
    length: str | None = None,
    **kwargs,
) -> DataFrame:
    """Remove leaked passages and drop documents that consist entirely of leaks.

    If the ``length`` column exists, it is updated to the character count of each modified text.
    Everything else is unchanged. Extra keyword arguments are passed to ``find_leaks``.
    """
    df = documents.select(struct("*").alias("row"), col(text).alias("text"))
    findings = find_leaks(df, items, **kwargs).filter("n_hit = 0 OR n_hit < n_words")
    updated_row = col("row").withField(f"`{text}`", col("clean_text"))
    if length in documents.columns:
        clean_length = F.length("clean_text").cast(documents.schema[length].dataType)
        updated_row = updated_row.withField(f"`{length}`", clean_length)
    clean_row = when(col("n_hit") > 0, updated_row).otherwise(col("row"))
    return findings.select(clean_row.alias("row")).select("row.*")


class LeakMatcher:
    """Suffix automaton over benchmark items, with the states of minimum-length leaks marked."""

    def __init__(self, items: pa.Table, min_words: int, min_coverage: float):
        words, offsets, _ = _tokenize(items["text"].combine_chunks())
        words = words.dictionary_encode()
        tokens = array("i", words.indices.to_numpy().tobytes())
        sequences = [tokens[start:end] for start, end in pairwise(offsets)]
        self.keys = items["key"].combine_chunks()
        self._vocabulary = words.dictionary
        self._automaton = automaton = SuffixAutomaton(sequences)

        # A mark (state, window, item) records that the state's passage of that length leaks the item.
        marks = array("i")
        for item, sequence in enumerate(sequences):
            window = min(min_words, math.ceil(min_coverage * len(sequence)))
            state = 0
            for prefix_length, token in enumerate(sequence, 1):
                state = automaton.suffix_state(automaton.move(state, token), window)
                if prefix_length >= window:
                    marks.extend((state, window, item))
        marks = np.asarray(marks).reshape(-1, 3).T
        states, windows, marked_items = marks[:, np.lexsort(marks[::-1])]
        runs = run_offsets(states, windows)
        mark_offsets = states[runs[:-1]].searchsorted(
            np.arange(len(automaton.link) + 1)
        )
        self._shortest = windows.min(initial=min_words)

        # Find the nearest marked state on each state's suffix link chain, or 0 if there is none.
        marked = np.where(
            np.diff(mark_offsets), np.arange(len(automaton.link)), automaton.link
        )
        marked[0] = 0
        while not np.array_equal(next_marked := marked[marked], marked):
            marked = next_marked
        (
            self._marked,
            self._first_marks,
            self._windows,
            self._first_items,
            self._items,
        ) = (
            array("i", values.astype(np.int32).tobytes())
            for values in (marked, mark_offsets, windows[runs[:-1]], runs, marked_items)
        )

    def tokens(self, words: pa.Array) -> np.ndarray:
        """Map words to the automaton's token ids, using -1 for out-of-vocabulary words."""
        return pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()

    def leaks(self, tokens: np.ndarray, offsets: Sequence[int]) -> Iterator[tuple]:
        """Yield (start, end, length of the longest match ending there, items) for each leak."""
        # An out-of-vocabulary word resets the automaton, so skip runs of known words that are too
        # short to contain a leak.
        bounds = np.union1d(run_offsets(tokens >= 0), offsets)
        runs = np.flatnonzero(
            (np.diff(bounds) >= self._shortest) & (tokens[bounds[:-1]] >= 0)
        )
        for start, stop in zip(bounds[runs].tolist(), bounds[runs + 1].tolist()):
            matches = self._automaton.walk(tokens[start:stop].tolist())
            for end, (state, length) in enumerate(matches, start + 1):
                while state := self._marked[state]:
                    for mark in range(*self._first_marks[state : state + 2]):
                        if self._windows[mark] <= length:
                            items = self._items[
                                slice(*self._first_items[mark : mark + 2])
                            ]
                            yield end - self._windows[mark], end, length, items
                    state = self._automaton.link[state]


def _scan(
    documents: DataFrame, text: str, matchers: Sequence[CachedBroadcast[LeakMatcher]]
) -> DataFrame:
    """Scan the documents once per automaton, so that a worker holds only one at a time."""
    findings = documents
    checkpoint = None
    previous_cols = []
    for shard_id, matcher in enumerate(matchers):
        if shard_id:
            old_checkpoint = checkpoint
            checkpoint = ScratchTable(findings).scoped()
            findings = checkpoint.rows
            previous_cols = ["longest_match", "item_ids", "spans"]
            if old_checkpoint:
                old_checkpoint.drop()
        scan_batch = _make_batch_scanner(matcher, has_all_items=len(matchers) == 1)
        findings = with_text_measures(
            findings, scan_batch, FINDINGS_SCHEMA, text, *previous_cols
        )
    return findings


def _rescan_until_clean(
    df: DataFrame, matchers: Sequence[CachedBroadcast[LeakMatcher]]
) -> DataFrame:
    """Rescan the modified texts with all automata until no leaks remain."""
    result = df.filter("clean_text IS NULL")
    pending = df.filter("clean_text IS NOT NULL").select(
        struct("*").alias("row"), "clean_text"
    )
    while not pending.isEmpty():
        rescan = materialize(_scan(pending.toDF("row", "text"), "text", matchers))
        final_row = col("row").withField("clean_text", col("text")).alias("row")
        result = result.union(
            rescan.filter("clean_text IS NULL").select(final_row).select("row.*")
        )
        pending = rescan.filter("clean_text IS NOT NULL").select("row", "clean_text")
    return result


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    data, offsets = get_string_buffers(texts)
    return split_words(ascii_lower(data), offsets, IS_WORD_BYTE)


def _make_batch_scanner(matcher_bc: CachedBroadcast[LeakMatcher], has_all_items: bool):
    """Build a batch scanner. With ``has_all_items``, it rescans modified texts within the task."""

    def scan_batch(texts: pa.Array, *previous: pa.Array) -> dict:
        findings = _match_texts(matcher_bc.value, texts, *previous)
        cleaned = findings["clean_text"]
        pending = [row for row, text in enumerate(cleaned) if text is not None]
        while has_all_items and pending:
            rescan_rows, pending = pending, []
            rescan = _match_texts(
                matcher_bc.value, pa.array([cleaned[row] for row in rescan_rows])
            )
            for row, text in zip(rescan_rows, rescan["clean_text"]):
                if text is not None:
                    cleaned[row] = text
                    pending.append(row)
        return findings | {"clean_text": pa.array(cleaned, pa.string())}

    return scan_batch


def _match_texts(matcher: LeakMatcher, texts: pa.Array, *previous: pa.Array) -> dict:
    """Match a batch of texts against one automaton and merge in any ``previous`` findings."""
    words, offsets, starts = _tokenize(texts)
    tokens = matcher.tokens(words)
    longest = np.zeros(len(texts), np.int64)
    item_ids = [[]] * len(texts)
    hit_mask = np.zeros(len(tokens), bool)
    items_by_row = {}
    if previous:
        longest = previous[0].to_numpy().astype(np.int64)
        item_ids = previous[1].to_pylist()
        span_starts, span_ends = (
            field.to_numpy() for field in previous[2].flatten().flatten()
        )
        span_rows = previous[2].value_parent_indices().to_numpy()
        hit_mask[ranges(offsets[span_rows] + span_starts, span_ends - span_starts)] = (
            True
        )
        items_by_row = {row: set() for row in span_rows}
    for start, end, length, items in matcher.leaks(tokens, offsets):
        row = offsets.searchsorted(start, "right") - 1
        hit_mask[start:end] = True
        longest[row] = max(longest[row], length)
        items_by_row.setdefault(row, set()).update(items)

    data, byte_offsets = get_string_buffers(texts)
    ends = starts + np.diff(get_string_buffers(words)[1])
    n_hit = np.zeros_like(longest)
    spans = [[]] * len(texts)
    cleaned = [None] * len(texts)
    for row, items in items_by_row.items():
        row_slice = slice(*offsets[row : row + 2])
        n_hit[row], spans[row] = hit_mask[row_slice].sum(), _find_true_runs(
            hit_mask[row_slice]
        )
        keys = {matcher.keys[item].as_py() for item in items}
        item_ids[row] = sorted(keys.union(item_ids[row]) - {None})
        cuts = [
            cut
            for a, b in spans[row]
            for cut in (starts[row_slice][a], ends[row_slice][b - 1])
        ]
        bounds = [byte_offsets[row], *cuts, byte_offsets[row + 1]]
        cleaned[row] = b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
    return {
        "n_words": np.diff(offsets),
        "n_hit": n_hit,
        "longest_match": longest,
        "item_ids": pa.array(item_ids, pa.list_(pa.string())),
        "spans": pa.array(
            spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        ),
        "clean_text": cleaned,
    }


def _find_true_runs(mask: np.ndarray) -> list[tuple[int, int]]:
    return [
        (start, end)
        for start, end in pairwise(run_offsets(mask).tolist())
        if mask[start]
    ]
