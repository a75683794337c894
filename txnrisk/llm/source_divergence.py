"""Pairwise vocabulary distances between a language's sources, and each source's distinctive terms.

A language's counts form a matrix with a row per source, largest first, and a column per term, most
frequent first, so that zeros cluster in large quadrants. It is stored as a k²-tree: Spark's keys
form the top levels, with a row per nonzero tile, and a ``Quadtree`` holds the lower levels.

Smoothing gives an absent term its source's *floor* weight, so zeros contribute without being
visited. Since ``|p - q| = p + q - 2 min(p, q)``, the L1 distance follows from the two sources'
*overlap*, the sum of their element-wise minimum weights. The larger source has the lower floor, so:

* where it is all zero, the overlap is its floor times the width, regardless of the other source;
* where only the other is all zero, prefix sums of its sorted weights give the overlap;
* only leaves covering the same columns in both trees are compared, many source pairs at once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
)

from txnrisk.llm.arrays import (
    lengths_to_offsets,
    get_string_buffers,
    row_sums,
    run_offsets,
)
from txnrisk.llm.quadtree import LEAF_SIDE, Quadtree
from txnrisk.llm.texts import ascii_lower, split_words, rebatch_by_bytes, text_slices
from txnrisk.operators.skew import (
    LookupTable,
    skew_safe_left_join,
    plan_slices,
    running_totals,
)
from txnrisk.sources.workspace import ScratchTable, materialize

MIN_DOCUMENTS = 30
SMOOTHING = 5
TOP_TERMS = 50
WEIGHT_SCALE = 10**9

# Tile shape as (sources, terms), and the batch sizes for term counting.
TILE_SHAPE = (64, 1_024)
BATCH_BYTES = 14 * 2**20
TERMS_PER_BATCH = 20_000

# Terms are runs of ASCII letters and non-ASCII characters.
IS_TERM_BYTE = np.array([byte >= 128 or chr(byte).isalpha() for byte in range(256)])

GROUP = ["lang", "source"]
_TERM_COUNTS_SCHEMA = """lang string, term string, documents bigint, n bigint, sources array<string>,
    counts array<bigint>"""


def source_divergence(
    documents: DataFrame,
    language: str = "lang",
    source: str = "source",
    text: str = "text",
    min_documents: int = MIN_DOCUMENTS,
    smoothing: int = SMOOTHING,
    top_terms: int = TOP_TERMS,
    tile_shape: tuple[int, int] = TILE_SHAPE,
) -> DataFrame:
    """Return rows of ``part``, ``item``, ``value`` and ``rank`` per ``lang`` and ``source``.

    A language's vocabulary is the V terms found in at least ``min_documents`` of its documents,
    with A to Z lowercased. In a source with N occurrences of these terms, a term seen ``count``
    times has the exact weight ``1 + floor(10**9 * (count + smoothing) / (N + smoothing * V))``.
    Language-level weights use the same formula.

    * Part 'pair' lists every other source in the language, with the L1 distance between weights.
    * Part 'term' lists the ``top_terms`` in the source whose weights most exceed the language's.

    Rows are ranked by descending value, with ties broken by item. A null text, language or source
    is treated as an empty string, and sources with no terms are still compared. Texts are never
    truncated, and duplicate rows are all counted. Other columns are ignored, and empty input gives
    an empty result.
    """
    if min(min_documents, smoothing, *tile_shape) < 1:
        raise ValueError(
            "The document limit, the smoothing and the tile's sides must be positive"
        )
    texts = documents.select(
        *[col(name).cast("string") for name in (language, source, text)]
    )
    texts = texts.toDF(*GROUP, "text").fillna("")

    with ScratchTable(
        texts.mapInArrow(_count_terms, _TERM_COUNTS_SCHEMA)
    ) as term_counts:
        vocab = _build_vocabulary(term_counts, min_documents, smoothing)
        term_index = vocab.select("lang", "term", "column")
        cells = materialize(
            skew_safe_left_join(term_counts, term_index, ["lang", "term"])
            .filter("column IS NOT NULL")
            .selectExpr(
                "lang", "column", "inline(arrays_zip(sources, counts)) AS (source, n)"
            )
            .groupBy(*GROUP, "column")
            .agg(F.sum("n").alias("n"))
        )
    stats = LookupTable(_compute_source_stats(texts, cells, vocab, smoothing), GROUP)
    cells = stats.attach_to(cells).withColumn(
        "weight", _smoothed_weight("n", "size", smoothing)
    )

    overlaps = materialize(
        _compute_overlaps(_build_tiles(cells, tile_shape), stats.table, tile_shape[0])
    )
    lang_weights = vocab.select("lang", "column", "term", "lang_weight")
    excess = skew_safe_left_join(cells, lang_weights, ["lang", "column"]).selectExpr(
        *GROUP, "term AS item", "weight - lang_weight AS value"
    )
    ranked_terms = _rank_items(excess.filter("value > 0"), "term").filter(
        col("rank") <= top_terms
    )
    return _rank_items(_compute_distances(stats.table, overlaps), "pair").union(
        ranked_terms
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield document frequency, total count and per-source counts by batch, language and term."""
    batch_counts = map(
        _count_batch_terms, rebatch_by_bytes(batches, "text", BATCH_BYTES)
    )
    for counts in filter(None, batch_counts):
        yield from pa.table(counts).to_batches(TERMS_PER_BATCH)


def _count_batch_terms(rows: pa.RecordBatch) -> pa.RecordBatch | None:
    langs, sources = map(pc.dictionary_encode, (rows["lang"], rows["source"]))
    lang_ids = langs.indices.to_numpy()
    source_ids = sources.indices.to_numpy()
    group_order = np.lexsort((source_ids, lang_ids))
    vocab, term_doc_keys, counts = _count_term_occurrences(
        rows["text"], group_order.argsort()
    )
    if not len(term_doc_keys):
        return None

    # The keys are sorted by term, language and source.
    term = (term_doc_keys // len(rows)).astype(np.int32)
    lang, source = (
        ids[group_order][term_doc_keys % len(rows)] for ids in (lang_ids, source_ids)
    )
    cell_offsets = run_offsets(term, lang, source)
    term_offsets = run_offsets(term[cell_offsets[:-1]], lang[cell_offsets[:-1]])
    starts = cell_offsets[term_offsets[:-1]]
    counts = row_sums(counts, cell_offsets)
    source_names = sources.dictionary.take(source[cell_offsets[:-1]])
    return pa.record_batch(
        {
            "lang": langs.dictionary.take(lang[starts]),
            "term": vocab.take(term[starts]).cast(rows["text"].type),
            "documents": np.diff(cell_offsets[term_offsets]),
            "n": row_sums(counts, term_offsets),
            "sources": pa.ListArray.from_arrays(term_offsets, source_names),
            "counts": pa.ListArray.from_arrays(term_offsets, counts),
        }
    )


def _count_term_occurrences(
    texts: pa.Array, doc_idx: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return distinct terms, sorted unique ``term * len(texts) + doc_idx`` keys, and key counts.

    Tokenizing needs many times a text's size in memory, so it runs in dictionary-encoded chunks.
    """
    chunks = []
    for chunk in text_slices(texts):
        data, offsets = get_string_buffers(texts[chunk])
        words, word_offsets, _ = split_words(ascii_lower(data), offsets, IS_TERM_BYTE)
        chunks.append(
            (words.dictionary_encode(), doc_idx[chunk], np.diff(word_offsets))
        )
    terms = pa.concat_arrays(
        [words.dictionary for words, _, _ in chunks]
    ).dictionary_encode()
    starts = lengths_to_offsets([len(words.dictionary) for words, _, _ in chunks])
    term_keys = terms.indices.to_numpy().astype(np.int64) * len(texts)
    keys = np.concatenate(
        [
            term_keys[start:][words.indices.to_numpy()]
            + np.repeat(chunk_doc_idx, lengths)
            for start, (words, chunk_doc_idx, lengths) in zip(starts, chunks)
        ]
    )
    keys.sort()
    key_offsets = run_offsets(keys)
    return terms.dictionary, keys[key_offsets[:-1]], np.diff(key_offsets)


def _smoothed_weight(count: str, total: str, smoothing: int) -> Column:
    """Compute the smoothed weight in decimals, as a scaled count of ten billion would overflow."""
    scaled = f"cast({count} + {smoothing} AS decimal(20, 0)) * {WEIGHT_SCALE}"
    return expr(
        f"if(n_terms = 0, 0, 1 + {scaled} div ({total} + {smoothing} * n_terms))"
    )


def _build_vocabulary(
    term_counts: DataFrame, min_documents: int, smoothing: int
) -> DataFrame:
    """Return each language's ``n_terms`` terms with their ``column`` index and ``lang_weight``."""
    vocab = materialize(
        term_counts.groupBy("lang", "term")
        .agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"))
        .filter(col("documents") >= min_documents)
        .selectExpr(
            "lang", "term", "n", "-n AS rarity", "xxhash64(term) AS draw", "1 AS terms"
        )
    )
    order_cols = ["rarity", "draw"]
    slices = plan_slices(vocab, ["lang"], order_cols)
    ranked = running_totals(
        vocab, ["lang"], [*order_cols, "term"], ["terms", "n"], slices
    )
    return materialize(
        ranked.withColumnRenamed("terms_total", "n_terms").select(
            "lang",
            "term",
            "n_terms",
            (col("terms_so_far") - 1).alias("column"),
            _smoothed_weight("n", "n_total", smoothing).alias("lang_weight"),
        )
    )


def _compute_source_stats(
    texts: DataFrame, cells: DataFrame, vocab: DataFrame, smoothing: int
) -> DataFrame:
    """Compute each source's ``size``, ``floor`` and ``row``, windowing over one row per source."""
    counts = cells.select(*GROUP, "n").union(texts.select(*GROUP, lit(0)))
    sizes = counts.groupBy(*GROUP).agg(F.sum("n").alias("size"))
    lang_window = Window.partitionBy("lang")
    return (
        sizes.join(vocab.filter("column = 0").select("lang", "n_terms"), "lang", "left")
        .fillna({"n_terms": 0})
        .withColumn("floor", _smoothed_weight("0", "size", smoothing))
        .withColumn(
            "row", row_number().over(lang_window.orderBy(desc("size"), "source")) - 1
        )
        .withColumn("last_row", F.max("row").over(lang_window))
    )


def _build_tiles(cells: DataFrame, shape: tuple[int, int]) -> DataFrame:
    """Build a packed quadtree per nonzero tile, keyed by row ``band`` and column ``stripe``."""
    height, width = shape

    def build_quadtree(key: tuple, tile: pa.Table) -> pa.Table:
        rows, columns, weights = (
            tile[name].to_numpy() for name in ("row", "column", "weight")
        )
        tree = Quadtree.of(rows % height, columns % width, weights, max(shape))
        values = [*(part.as_py() for part in key), *tree.pack()]
        return pa.table(
            [[x] for x in values], names=["lang", "band", "stripe", "bits", "leaves"]
        )

    tile_key_exprs = [f"row div {height} AS band", f"column div {width} AS stripe"]
    return materialize(
        cells.selectExpr("lang", *tile_key_exprs, "row", "column", "weight")
        .groupBy("lang", "band", "stripe")
        .applyInArrow(
            build_quadtree,
            "lang string, band bigint, stripe bigint, bits binary, leaves binary",
        )
    )


def _compute_overlaps(
    tiles: DataFrame, source_stats: DataFrame, height: int
) -> DataFrame:
    """Compute the ``overlap`` above the row's floor for each pair with ``row <= other_row``."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (pair for batch in batches for pair in batch.to_struct_array()):
            pair = pair.as_py()
            tree = Quadtree.unpack(pair["bits"], pair["leaves"])
            floors = pair["floors"]
            other = pair["other_bits"] and Quadtree.unpack(
                pair["other_bits"], pair["other_leaves"]
            )
            overlap = _tile_overlap(
                tree, np.int64(floors), other, np.int64(pair["other_floors"])
            )
            overlap = (
                np.triu(overlap) if pair["band"] == pair["other_band"] else overlap
            )
            rows, other_rows = np.nonzero(overlap)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(pair["lang"], len(rows)),
                    "row": rows + pair["band"] * height,
                    "other_row": other_rows + pair["other_band"] * height,
                    "overlap": overlap[rows, other_rows],
                }
            )

    # Floors increase with the row index, so sorting them restores row order.
    bands = source_stats.groupBy("lang", expr(f"row div {height}").alias("band")).agg(
        sort_array(collect_list(col("floor").cast("double"))).alias("floors"),
        expr(f"max(last_row) div {height} AS last_band"),
    )
    other_bands = bands.selectExpr(
        "lang", "band AS other_band", "floors AS other_floors"
    )
    other_tiles = tiles.toDF(
        "lang", "other_band", "stripe", "other_bits", "other_leaves"
    )
    other_band = explode(sequence("band", "last_band"))
    pairs = skew_safe_left_join(tiles, bands, ["lang", "band"]).withColumn(
        "other_band", other_band
    )
    return (
        skew_safe_left_join(pairs, other_bands, ["lang", "other_band"])
        .join(other_tiles, ["lang", "other_band", "stripe"], "left")
        .mapInArrow(
            compare_tiles, "lang string, row bigint, other_row bigint, overlap bigint"
        )
        .groupBy("lang", "row", "other_row")
        .agg(F.sum("overlap").alias("overlap"))
    )


def _tile_overlap(
    tree: Quadtree,
    floors: np.ndarray,
    other_tree: Quadtree | None,
    other_floors: np.ndarray,
) -> np.ndarray:
    """Sum the minimum weights for each row pair, subtracting the first row's floor per term."""
    padded = np.pad(other_floors, (0, LEAF_SIDE))
    overlap = np.zeros((len(floors) + LEAF_SIDE, len(padded)), np.int64)

    # First treat the other tile as all zero, which caps each weight at the other row's floor.
    rows, weights = tree.values_by_row()
    for row in np.unique(rows):
        values = np.sort(weights[rows == row])
        n_below = values.searchsorted(padded)
        overlap[row] = (
            lengths_to_offsets(values)[n_below]
            + (len(values) - n_below) * padded
            - len(values) * floors[row]
        )

    if other_tree:
        leaves, starts, other_leaves, other_starts = tree.facing_leaves(other_tree)
        rows, other_rows = (
            start[:, None] + np.arange(LEAF_SIDE) for start in (starts, other_starts)
        )
        min_weights = np.minimum(leaves[:, :, None, :], other_leaves[:, None, :, :])
        corrections = np.maximum(
            min_weights - padded[other_rows][:, None, :, None], 0
        ).sum(axis=3)
        np.add.at(overlap, (rows[:, :, None], other_rows[:, None, :]), corrections)
    return overlap[: len(floors), : len(other_floors)]


def _compute_distances(source_stats: DataFrame, overlaps: DataFrame) -> DataFrame:
    """Compute the L1 distance per ordered source pair. A source's ``mass`` is its self-overlap."""
    self_overlaps = overlaps.filter("row = other_row").drop("other_row")
    sources = source_stats.join(self_overlaps, ["lang", "row"], "left").selectExpr(
        "* EXCEPT (overlap)", "n_terms * floor + zeroifnull(overlap) AS mass"
    )
    other_sources = sources.selectExpr(
        "lang",
        "row AS other",
        "source AS item",
        "floor AS other_floor",
        "mass AS other_mass",
    )
    join_keys = {"row": least("row", "other"), "other_row": greatest("row", "other")}
    total_overlap = "n_terms * least(floor, other_floor) + zeroifnull(overlap)"
    return (
        sources.withColumn("other", explode(sequence(lit(0), "last_row")))
        .filter("other != row")
        .join(other_sources, ["lang", "other"])
        .withColumns(join_keys)
        .join(overlaps, ["lang", "row", "other_row"], "left")
        .selectExpr(
            *GROUP, "item", f"mass + other_mass - 2 * ({total_overlap}) AS value"
        )
    )


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*GROUP).orderBy(desc("value"), "item"))
    return items.select(
        *GROUP, lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
