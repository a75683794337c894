"""Extract the main text of web pages by detecting and removing each host's template.

Each page is tokenized into words, with a markup path token before each block. A host's token
streams are concatenated, and a suffix array groups identical passages (token n-grams). A passage
that appears on enough distinct pages is treated as template. Blocks covered by template passages
are removed and unique text is kept. Boilerplate that does not repeat, such as user comments,
rotating ads or the navigation of a single-page host, is removed when the markup identifies it.

Large hosts are partitioned into shards of bounded size, which does not change the result. Passage
counts are first aggregated across shards by truncated hash. This yields candidate passages with no
false negatives and identifies duplicate pages. The candidates are then recounted by full hash, with
duplicates of the same story (article content) counted once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log2,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    xxhash64,
)
from pyspark.sql.types import StructType

from txnrisk.llm.arrays import (
    combine_hashes,
    flatten_lists,
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    hash_strings,
)
from txnrisk.llm.html_blocks import ARTICLE, CITED, FURNITURE, PARAGRAPH, page_blocks
from txnrisk.llm.passage_counts import (
    SHARD_COUNTS_SCHEMA,
    aggregate_host_totals,
    read_totals,
    build_shard_counts,
)
from txnrisk.llm.texts import rebatch_by_bytes
from txnrisk.operators.skew import skew_safe_left_join

# Target shard size in HTML bytes and in pages, whichever is reached first.
SHARD_BYTES = 4 * 2**20
SHARD_PAGES = 256

# Passage counts are aggregated in one bucket per shard. Every shard writes to every bucket, so the
# bucket count is capped at SMALL_BUCKETS until each holds BUCKET_SHARDS full shards of passages.
SMALL_BUCKETS = 64
BUCKET_SHARDS = 4

# A truncated hash has ceil(log2(host size in bytes)) bits plus this many.
EXTRA_HASH_BITS = 2

BLOCKS_TYPE = pa.list_(
    pa.struct({"place": pa.int64(), "zone": pa.int8(), "kind": pa.int8()})
)


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for classifying repeated text as template.

    A passage of ``passage_tokens`` tokens is template if it appears on at least ``min_pages``
    pages, or ``article_min_pages`` inside a marked article, regardless of host size. A whole block
    is removed if such passages cover at least ``block_share`` of its words. A page is a duplicate
    if its unique text is below ``min_own_words`` words or ``min_own_share`` of its story.
    Duplicates of the same story count as one page.

    Real content can also be quoted or repeated. Headings, quotations and blocks with the same
    markup path as the page's unique text are therefore kept regardless of frequency if they are
    inside a marked article or shorter than a passage.
    """

    passage_tokens: int = 8
    min_pages: int = 3
    article_min_pages: int = 5
    block_share: float = 0.7
    min_own_words: int = 16
    min_own_share: float = 0.1


def extract_main_text(
    pages: DataFrame,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    rules: TemplateRules = TemplateRules(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return each page's ``key``, ``url``, extracted main ``text`` and ``n_template_words``.

    The text has one line per block, in document order. ``n_template_words`` is the number of words
    in the page's template blocks. Duplication alone never empties a page: if all its text repeats,
    the least frequent blocks are kept, as is a marked article that is mostly repeated text.

    Null or empty HTML yields empty text. Pages whose URL is null or has no host are classified by
    markup alone. Duplicate rows are all returned, and rows sharing a key count as one page. Pages
    are never truncated, other columns are ignored, and empty input yields an empty DataFrame.
    """
    pages = pages.select(
        col(key).alias("key"),
        col(url).cast("string").alias("url"),
        col(html).cast("string").alias("html"),
    ).withColumns({"host": extract_host("url"), "page": xxhash64("key")})
    host_bytes = greatest(F.sum(octet_length("html")), lit(1))
    shard_count = ceil(greatest(host_bytes / shard_bytes, count("*") / SHARD_PAGES))
    min_buckets = ceil(host_bytes / (BUCKET_SHARDS * shard_bytes))
    host_params_df = pages.groupBy("host").agg(
        lit(rules.min_pages).cast("long").alias("needed"),
        shard_count.alias("shards"),
        greatest(min_buckets, least(shard_count, lit(SMALL_BUCKETS))).alias("buckets"),
        (ceil(log2(host_bytes)) + EXTRA_HASH_BITS).alias("bits"),
    )
    parsed_df = skew_safe_left_join(_parse_pages(pages), host_params_df, ["host"])
    # All three passes reuse this shuffle.
    sharded_df = parsed_df.withColumn("shard", pmod("page", "shards")).repartition(
        "host", "shard"
    )

    def group_by_shard():
        return sharded_df.toDF(*sharded_df.columns).groupBy("host", "shard")

    def find_candidates(shard: pa.Table) -> pa.Table:
        params = shard.select(["host", "shards", "needed", "bits"])[:1].to_pylist()[0]
        stream = TokenStream(shard, rules, params["bits"])
        passages, page_counts = stream.passage_pages()
        # Other shards may add to any count, so pruning is only safe for single-shard hosts.
        mask = ((page_counts >= params["needed"]) | (params["shards"] > 1)) & (
            params["host"] != ""
        )
        return build_shard_counts(
            shard,
            passages[mask],
            page_counts[mask],
            np.zeros_like(page_counts[mask]),
            params["bits"],
        )

    def count_candidates(shard: pa.Table, candidates: pa.Table) -> pa.Table:
        stream = TokenStream(shard, rules, shard["bits"][0].as_py())
        passages, page_counts, _ = read_totals(candidates)
        starts, passage_indices = stream.occurrences(passages)
        story_hashes = _fingerprint_duplicate_stories(
            shard, stream, starts, page_counts[passage_indices], rules
        )
        return build_shard_counts(shard, *stream.story_pages(starts, story_hashes))

    def remove_template(shard: pa.Table, totals: pa.Table) -> pa.Table:
        stream = TokenStream(shard, rules)
        passages, *counts = read_totals(totals)
        starts, passage_indices = stream.occurrences(passages)
        block_counts = (
            stream.block_recurrence(starts, n[passage_indices], rules.block_share)
            for n in counts
        )
        return _remove_template_blocks(shard, stream, *block_counts, rules)

    candidates = aggregate_host_totals(
        group_by_shard().applyInArrow(find_candidates, SHARD_COUNTS_SCHEMA)
    )
    totals = aggregate_host_totals(
        group_by_shard()
        .cogroup(candidates)
        .applyInArrow(count_candidates, SHARD_COUNTS_SCHEMA)
    )
    schema = StructType([pages.schema["key"], pages.schema["url"]])
    schema.add("text", "string").add("n_template_words", "long")
    extracted_df = (
        group_by_shard().cogroup(totals).applyInArrow(remove_template, schema)
    )
    return extracted_df.toDF(key, url, "text", "n_template_words")


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without "www.", or an empty string if it has none."""
    pattern = (
        r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
    )
    return coalesce(regexp_extract(lower(url), pattern, 1), lit(""))


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix array sorted on the first ``depth`` tokens, using prefix doubling.

    Also returns the offsets of the runs of suffixes that share that prefix.
    """
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        pairs = ranks << 32 | np.pad(ranks, (0, step))[step:]
        order = np.argsort(pairs)
        runs = run_offsets(pairs[order])
        prefix_length += step
        if prefix_length == depth:
            return order, runs
        ranks[order] = offsets_to_row_indices(runs) + 1


class TokenStream:
    """The concatenated tokens of a shard's pages.

    Each block is encoded as its markup path token followed by its words, padded to at least one
    passage with the path token. Passages are keyed by the leading ``bits`` bits of their hashes.
    """

    def __init__(self, shard: pa.Table, rules: TemplateRules, bits: int = 64):
        self._rules = rules
        self._shift = np.uint64(64 - bits)
        self.blocks, self.page_blocks = flatten_lists(shard["blocks"].combine_chunks())
        lines = filter(None, map(zstandard.decompress, shard["lines"].to_pylist()))
        self.texts = pc.split_pattern(
            pa.array(list(lines), pa.string()), "\n"
        ).flatten()
        words, word_offsets = flatten_lists(pc.split_pattern(self.texts, " "))
        words = words.dictionary_encode()
        self.block_words = np.diff(word_offsets)
        path_hashes, path_ids = np.unique(
            self.blocks.field("place").to_numpy(), return_inverse=True
        )

        sizes = np.maximum(self.block_words + 1, rules.passage_tokens)
        offsets = lengths_to_offsets(sizes)
        self._word_positions = ranges(offsets[:-1] + 1, self.block_words)
        self._tokens = np.repeat(len(words.dictionary) + path_ids, sizes)
        self._tokens[self._word_positions] = words.indices.to_numpy()
        hashes = np.append(hash_strings(words.dictionary), path_hashes.view(np.uint64))
        self._hashes = _hash_passages(hashes[self._tokens], rules.passage_tokens)

        self._block_offsets = offsets
        self._rows = rows = offsets_to_row_indices(offsets[self.page_blocks])
        unique_pages, row_to_page = np.unique(
            shard["page"].to_numpy(), return_inverse=True
        )
        self._page_count = len(unique_pages)
        self._pages = row_to_page[rows]
        remaining_tokens = offsets[self.page_blocks[1:]][rows] - np.arange(len(rows))
        self._starts_passage = remaining_tokens >= rules.passage_tokens

    def passage_pages(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each distinct passage and the number of pages containing it."""
        suffixes, runs = build_suffix_array(self._tokens, self._rules.passage_tokens)
        pairs = offsets_to_row_indices(runs) * self._page_count + self._pages[suffixes]
        pairs = np.sort(pairs[self._starts_passage[suffixes]])
        page_counts = np.bincount(pairs[run_offsets(pairs)[:-1]] // self._page_count)
        passage_indices = np.flatnonzero(page_counts)
        return (
            self._hashes[suffixes[runs[passage_indices]]] >> self._shift,
            page_counts[passage_indices],
        )

    def occurrences(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of each matching passage and its index in ``passages``."""
        passage_indices = pc.index_in(self._hashes >> self._shift, pa.array(passages))
        passage_indices = passage_indices.fill_null(-1).to_numpy()
        starts = np.flatnonzero((passage_indices >= 0) & self._starts_passage)
        return starts, passage_indices[starts].astype(np.int64)

    def story_pages(
        self, starts: np.ndarray, story_hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Count distinct pages per (passage, story) pair for the passages at ``starts``.

        Returns the full passage hashes, page counts and story hashes.
        """
        columns = (
            self._hashes[starts],
            story_hashes[self._rows[starts]],
            self._pages[starts],
        )
        order = np.lexsort(columns[::-1])
        distinct = order[run_offsets(*(column[order] for column in columns))[:-1]]
        passages, story_hashes = (column[distinct] for column in columns[:2])
        runs = run_offsets(passages, story_hashes)
        return passages[runs[:-1]], np.diff(runs), story_hashes[runs[:-1]]

    def block_recurrence(
        self, starts: np.ndarray, page_counts: np.ndarray, min_coverage: float
    ) -> np.ndarray:
        """Return the page frequency of each block.

        This is the largest n such that passages on at least n pages cover ``min_coverage`` of the
        block's words.
        """
        token_freqs = np.zeros(len(self._tokens), np.int64)
        for step in range(self._rules.passage_tokens):
            token_freqs[starts + step] = np.maximum(
                token_freqs[starts + step], page_counts
            )
        offsets = lengths_to_offsets(self.block_words)
        scale = page_counts.max(initial=0) + 1
        sorted_freqs = (
            np.sort(
                offsets_to_row_indices(offsets) * scale
                + token_freqs[self._word_positions]
            )
            % scale
        )
        return sorted_freqs[
            offsets[1:] - np.ceil(min_coverage * self.block_words).clip(1).astype(int)
        ]

    def block_fingerprints(
        self, starts: np.ndarray, page_counts: np.ndarray
    ) -> np.ndarray:
        """Return the hash of the passage with the highest page count within each block, or 0."""
        blocks = np.searchsorted(self._block_offsets, starts, "right") - 1
        in_block = (
            starts + self._rules.passage_tokens <= self._block_offsets[blocks + 1]
        )
        max_counts = np.zeros(len(self.block_words), np.int64)
        np.maximum.at(max_counts, blocks[in_block], page_counts[in_block])
        is_most_frequent = in_block & (page_counts == max_counts[blocks])
        fingerprints = np.zeros(len(max_counts), np.uint64)
        np.maximum.at(
            fingerprints,
            blocks[is_most_frequent],
            self._hashes[starts[is_most_frequent]],
        )
        return fingerprints


def _hash_passages(token_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of ``length`` tokens starting at each position."""
    hashes = token_hashes
    padded = np.pad(token_hashes, (0, length))
    for step in range(1, length):
        hashes = combine_hashes(hashes, padded[step : step + len(token_hashes)])
    return hashes


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Replace the HTML column with block metadata (``blocks``) and compressed text (``lines``)."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor().compress
        for batch in rebatch_by_bytes(batches, "html"):
            parsed = [page_blocks(markup or "") for markup in batch["html"].to_pylist()]
            lines = [
                compress("\n".join(block.text for block in page).encode())
                for page in parsed
            ]
            blocks = pa.array(
                [[block[1:] for block in page] for page in parsed], BLOCKS_TYPE
            )
            batch = batch.drop_columns("html").append_column("blocks", blocks)
            yield batch.append_column("lines", pa.array(lines, pa.binary()))

    blocks_ddl = "blocks array<struct<place: bigint, zone: tinyint, kind: tinyint>>"
    return pages.mapInArrow(
        parse_batches,
        f"{pages.drop('html').schema.toDDL()}, {blocks_ddl}, lines binary",
    )


def _same_markup_path_mask(
    stream: TokenStream, reference_mask: np.ndarray
) -> np.ndarray:
    """Flag blocks that share a markup path with a ``reference_mask`` block on the same page."""
    path_keys = (
        offsets_to_row_indices(stream.page_blocks) << 32
        | stream.blocks.field("place").to_numpy()
    )
    return np.isin(path_keys, path_keys[reference_mask])


def _duplicate_content_mask(
    stream: TokenStream, is_repeated: np.ndarray, rules: TemplateRules
) -> np.ndarray:
    """Flag the blocks that make up the story on each duplicate page.

    These are the repeated blocks that are paragraphs or share a markup path with the page's unique
    body text. If the page has no unique body text, all repeated blocks qualify.
    """
    offsets = stream.page_blocks
    word_counts = stream.block_words
    rows = offsets_to_row_indices(offsets)
    kinds = stream.blocks.field("kind").to_numpy()
    is_candidate = stream.blocks.field("zone").to_numpy() != FURNITURE
    is_body = is_candidate & ~is_repeated & (kinds != CITED)
    is_prose = (
        (kinds == PARAGRAPH)
        | _same_markup_path_mask(stream, is_body)
        | (row_sums(is_body, offsets) == 0)[rows]
    )
    is_story = is_candidate & is_repeated & is_prose
    unique_words, shared_words = (
        row_sums(word_counts * mask, offsets)
        for mask in (is_candidate & ~is_repeated, is_story)
    )
    min_unique_words = np.maximum(
        rules.min_own_words, rules.min_own_share * (unique_words + shared_words)
    )
    return is_story & (unique_words < np.minimum(min_unique_words, shared_words))[rows]


def _fingerprint_duplicate_stories(
    shard: pa.Table,
    stream: TokenStream,
    starts: np.ndarray,
    page_counts: np.ndarray,
    rules: TemplateRules,
) -> np.ndarray:
    """Return a per-row hash shared by duplicates of the same story, or 0 for non-duplicate pages.

    The hash is the fingerprint of the story's longest block.
    """
    # An edited block only partly repeats, so a block is unique only if most of its text is.
    is_repeated = (
        stream.block_recurrence(starts, page_counts, 1 - rules.block_share) > 0
    )
    rows = offsets_to_row_indices(stream.page_blocks)
    fingerprints = stream.block_fingerprints(starts, page_counts)
    order = np.lexsort((fingerprints, -stream.block_words, rows))
    order = order[_duplicate_content_mask(stream, is_repeated, rules)[order]]
    longest_blocks = order[run_offsets(rows[order])[:-1]]
    story_hashes = np.zeros(len(shard), np.uint64)
    story_hashes[rows[longest_blocks]] = fingerprints[longest_blocks]
    return story_hashes


def _remove_template_blocks(
    shard: pa.Table,
    stream: TokenStream,
    page_counts: np.ndarray,
    story_counts: np.ndarray,
    rules: TemplateRules,
) -> pa.Table:
    """Remove template blocks, given the number of pages and stories each block appears in."""
    offsets = stream.page_blocks
    word_counts = stream.block_words
    rows = offsets_to_row_indices(offsets)
    zones = stream.blocks.field("zone").to_numpy()
    is_candidate = zones != FURNITURE
    in_article = zones == ARTICLE

    def count_page_words(mask: np.ndarray) -> np.ndarray:
        return row_sums(word_counts * mask, offsets)

    def min_story_count(mask: np.ndarray) -> np.ndarray:
        min_counts = np.full(len(shard), np.inf)
        np.minimum.at(min_counts, rows[mask], story_counts[mask])
        return min_counts[rows]

    is_repeated = story_counts >= np.where(
        in_article, rules.article_min_pages, rules.min_pages
    )
    # Adjacent blocks are measured as one passage; the + 1 is its leading markup path token.
    runs = run_offsets(rows, zones, is_repeated)
    is_short = (
        row_sums(word_counts, runs)[offsets_to_row_indices(runs)] + 1
        < rules.passage_tokens
    )
    is_cited = stream.blocks.field("kind").to_numpy() == CITED
    is_exempt = (
        is_cited | _same_markup_path_mask(stream, is_candidate & ~is_repeated)
    ) & (in_article | is_short)

    # Near-duplicates may be counted as several stories, but far fewer than their page count.
    is_duplicate = _duplicate_content_mask(stream, page_counts > 0, rules) & (
        2 * story_counts <= page_counts
    )
    is_duplicate &= story_counts <= 2 * min_story_count(is_duplicate)
    is_template = is_repeated & ~is_exempt & ~is_duplicate

    # Never empty a page: keep a mostly repeated marked article, or else the least frequent blocks.
    unique_words = count_page_words(is_candidate & ~is_template)[rows]
    is_template &= ~(
        in_article & (2 * unique_words < count_page_words(is_candidate)[rows])
    )
    is_template &= ~(
        (unique_words == 0)
        & is_candidate
        & (story_counts == min_story_count(is_candidate))
    )

    keep_mask = is_candidate & ~is_template
    lines = stream.texts.filter(keep_mask)
    texts = pc.binary_join(
        pa.ListArray.from_arrays(lengths_to_offsets(keep_mask)[offsets], lines), "\n"
    )
    return pa.table(
        [shard["key"], shard["url"], texts, count_page_words(is_template)],
        names=["key", "url", "text", "n_template_words"],
    )
