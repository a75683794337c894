"""Detect license texts by diagonal voting, using only Spark's built-in functions.

Each word trigram in a document is hashed and joined to an index of template trigram positions.
A hit votes for its *diagonal*: the document position minus the template position. A verbatim copy
puts all its votes on one diagonal, and each inserted or deleted word shifts later hits to the next
one, so neighbouring diagonals are merged into bands. A band with enough votes marks a candidate
span, which is verified by its word-level edit distance to the template.

A frequently repeated phrase votes for successive diagonals and could chain them into an unbounded
band. To prevent this, a diagonal joins a band only if nearby votes cover enough distinct template
parts, which holds for every valid match. Since a match uses each template position once, a band
also keeps just one hit per position, taken from the diagonal with the most votes.

An edit near either end of a match leaves the words beyond it without hits, so each span is extended
past its outermost hits as far as that reduces its edit distance to the template.

Each hit includes a few words of context, so spans are verified without rereading or reshuffling the
texts. Only hits and one small row per document are shuffled.
"""

import re
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    desc,
    expr,
    lag,
    left,
    levenshtein,
    lit,
    regexp_extract_all,
    reverse,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from txnrisk.functions.expressions import evaluate_once
from txnrisk.llm.license_texts import TEMPLATES, Template
from txnrisk.operators.skew import fits_broadcast
from txnrisk.sources.formats import create_small_table

# A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

NGRAM_SIZE = 3
MIN_SIMILARITY = 0.8
MAX_SHIFT = 8
CONTEXT_WORDS = 24

# Maximum number of parts per template, one for each bit of the coverage bitmask.
TEMPLATE_PARTS = 64

_DOCUMENT_COLUMNS = ["key", "text_hash", "n_words"]
_TEMPLATE_COLUMNS = ["template_no", "is_exact"]
_ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    key: str = "doc_id",
    text: str = "text",
    min_similarity: float = MIN_SIMILARITY,
    max_shift: int = MAX_SHIFT,
) -> DataFrame:
    """Return each document's ``key``, ``n_words`` and the ``licenses`` matched in its full text.

    Each match has zero-based ``start`` and ``end`` word offsets, the template's ``label`` and
    ``name``, and a ``similarity`` of 1 - word edits / template words. ASCII case, punctuation and
    whitespace are ignored. Every occurrence of an exact template is reported. Fuzzy matches require
    ``min_similarity``, three consecutive unedited words, and at most ``max_shift`` words inserted
    or deleted at any one position. Among fuzzy matches with overlapping hits, the one with the
    highest count of unedited words minus edits is kept, with ties broken by template order.

    Null or empty texts have no words or matches, and text length is unlimited. Rows are
    deduplicated by key and text, including null keys. Other columns are ignored, and empty input
    returns an empty result. Raises ``ValueError`` if a template has fewer than three words.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1")
    templates_df = _build_template_table(
        documents.sparkSession, templates, min_similarity
    )
    estimated_bytes = sum(64 * len(template.text) for template in templates)
    join_hint = (
        "broadcast"
        if fits_broadcast(documents.sparkSession, estimated_bytes)
        else "merge"
    )

    lowercase_text = translate(
        col(text).cast("string"), ascii_uppercase, ascii_lowercase
    )
    words_df = documents.select(
        col(key).alias("key"),
        xxhash64(text).alias("text_hash"),
        regexp_extract_all(
            coalesce(lowercase_text, lit("")), lit(WORD_PATTERN), 0
        ).alias("words"),
    )
    # Repartition by document once so that later steps need no additional shuffle.
    diagonals_df = _count_diagonal_hits(
        words_df, _places(templates_df).hint(join_hint)
    ).repartition(*_DOCUMENT_COLUMNS)
    max_edits = max(
        (_max_edits(template, min_similarity) for template in templates), default=0
    )
    bands_df = _merge_diagonals(_drop_isolated_hits(diagonals_df, max_edits), max_shift)
    matches_df = _resolve_overlaps(
        _verify_bands(bands_df, templates_df.drop("is_exact").hint(join_hint))
    )
    license_match = when(
        col("is_found"), struct("start", "end", "label", "name", "similarity")
    )
    return (
        matches_df.groupBy(*_DOCUMENT_COLUMNS)
        .agg(sort_array(collect_list(license_match)).alias("licenses"))
        .select(col("key").alias(key), col("n_words").cast("long"), "licenses")
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template], min_similarity: float
) -> DataFrame:
    """Build one row per template. ``letters`` has one character per word, for ``levenshtein``."""
    records = []
    for template_no, template in enumerate(templates):
        (name, label, _, is_exact), words = template, _tokenize_template(template)
        if len(words) < NGRAM_SIZE:
            raise ValueError(f"The template {name!r} has fewer than {NGRAM_SIZE} words")
        word_to_char = {word: chr(0x10000 + index) for index, word in enumerate(words)}
        encoded_text = "".join(map(word_to_char.get, words))
        max_edits = _max_edits(template, min_similarity)
        records.append(
            (template_no, is_exact, name, label, words, encoded_text, max_edits)
        )
    schema = """template_no int, is_exact boolean, name string, label string, words array<string>,
        letters string, max_edits int"""
    return create_small_table(spark, records, schema)


def _tokenize_template(template: Template) -> list[str]:
    return re.findall(WORD_PATTERN, template.text.translate(_ASCII_LOWER))


def _max_edits(template: Template, min_similarity: float) -> int:
    return (
        0
        if template.is_exact
        else int((1 - min_similarity) * len(_tokenize_template(template)) + 1e-9)
    )


def _explode_ngrams(words_df: DataFrame) -> DataFrame:
    """Explode ``words`` into one hashed ``gram`` per ``position``, plus a null sentinel at -1."""
    ngram_args = ", ".join(
        f"get(words, position + {offset})" for offset in range(NGRAM_SIZE)
    )
    last_position = f"greatest(size(words) - {NGRAM_SIZE}, -1)"
    positions_df = words_df.selectExpr(
        "*", f"explode_outer(sequence(-1, {last_position})) AS position"
    )
    return positions_df.withColumn(
        "gram", expr(f"if(position < 0, NULL, xxhash64({ngram_args}))")
    )


def _places(templates_df: DataFrame) -> DataFrame:
    """Index template n-grams with their position (``place``) and coverage bit (``part``).

    ``min_parts`` is the minimum number of template parts that a valid match covers.
    """
    ngram_count = f"(size(words) - {NGRAM_SIZE - 1})"
    part_size = f"ceil({ngram_count} / {TEMPLATE_PARTS})"
    return (
        _explode_ngrams(templates_df)
        .filter("gram IS NOT NULL")
        .selectExpr(
            "gram",
            *_TEMPLATE_COLUMNS,
            "position AS place",
            f"shiftleft(1L, int(position div {part_size})) AS part",
            f"ceil(({ngram_count} - {NGRAM_SIZE} * max_edits) / {part_size}) AS min_parts",
        )
    )


def _count_diagonal_hits(words_df: DataFrame, ngram_index_df: DataFrame) -> DataFrame:
    """Collect ``hits`` by document, template and ``diagonal``, plus a sentinel row per document."""
    preceding_count = f"least(greatest(position, 0), {CONTEXT_WORDS - NGRAM_SIZE})"
    ngrams_df = _explode_ngrams(words_df).selectExpr(
        "key",
        "text_hash",
        "size(words) AS n_words",
        "position",
        "gram",
        f"slice(words, greatest(position, 0) + 1 - {preceding_count}, {preceding_count}) AS earlier",
        f"slice(words, greatest(position, 0) + 1, {CONTEXT_WORDS} * int(position >= 0)) AS context",
    )
    hits_df = ngrams_df.join(ngram_index_df, "gram", "left").filter(
        "position < 0 OR template_no IS NOT NULL"
    )
    diagonal = (col("position") - col("place")).alias("diagonal")
    return hits_df.groupBy(
        *_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "min_parts", diagonal
    ).agg(
        collect_set(struct("position", "place", "earlier", "context")).alias("hits"),
        bit_or("part").alias("parts"),
    )


def _drop_isolated_hits(diagonals_df: DataFrame, max_edits: int) -> DataFrame:
    """Drop diagonals whose nearby hits cover too few template parts.

    No valid match is lost, because the distance between its diagonals is at most its edit count.
    """
    window = Window.partitionBy(*_DOCUMENT_COLUMNS, "template_no").orderBy("diagonal")
    nearby_parts = bit_count(
        bit_or("parts").over(window.rangeBetween(-max_edits, max_edits))
    )
    coverage_df = diagonals_df.withColumn("nearby_parts", nearby_parts)
    return coverage_df.filter("template_no IS NULL OR nearby_parts >= min_parts")


def _merge_diagonals(diagonals_df: DataFrame, max_shift: int) -> DataFrame:
    """Merge diagonals into bands of ``hits`` in document order. Exact templates are not merged."""
    window = Window.partitionBy(*_DOCUMENT_COLUMNS, "template_no").orderBy("diagonal")
    is_near = col("diagonal") - lag("diagonal").over(window) <= max_shift
    new_band_flag = when(is_near & ~col("is_exact"), 0).otherwise(1)
    band_keys = [*_DOCUMENT_COLUMNS, *_TEMPLATE_COLUMNS, "band"]
    return (
        diagonals_df.withColumn("opens_band", new_band_flag)
        .withColumn("band", F.sum("opens_band").over(window))
        .selectExpr(
            *band_keys, "diagonal", "size(hits) AS votes", "explode_outer(hits) AS hit"
        )
        .groupBy(*band_keys, "hit.place")
        .agg(expr("max_by(hit, (votes, -diagonal)) AS hit"))
        .groupBy(*band_keys)
        .agg(sort_array(collect_list("hit")).alias("hits"))
    )


def _verify_bands(bands_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Compute each band's span and set ``is_found`` if it is within the template's edit limit.

    An edit affects at most three n-grams, so bands with too few hits to match are not compared.
    """
    gap = f"coalesce(get(hits, at + 1).position - hit.position, {NGRAM_SIZE})"
    span_words = f"""flatten(transform(hits, (hit, at) ->
        concat(slice(hit.context, 1, {gap}), array_repeat('', {gap} - {CONTEXT_WORDS}))))"""
    head = _best_matching_prefix(
        "reverse(first_hit.earlier)", "reverse(left(letters, first_hit.place))"
    )
    tail = _best_matching_prefix(
        f"slice(last_hit.context, {NGRAM_SIZE + 1}, {CONTEXT_WORDS})",
        f"substr(letters, last_hit.place + {NGRAM_SIZE + 1})",
    )
    is_candidate = expr(f"""size(hits) > size(words) - {NGRAM_SIZE} * (max_edits + 1)
        AND abs(end - start - size(words)) <= max_edits""")
    edit_distance = levenshtein(
        concat("head", _encode_words(span_words), "tail"), "letters"
    )
    return (
        bands_df.join(templates_df, "template_no", "left")
        .selectExpr("*", "hits[0] AS first_hit", "element_at(hits, -1) AS last_hit")
        .withColumn("votes_start", expr("bigint(first_hit.position)"))
        .withColumn("votes_end", expr(f"bigint(last_hit.position) + {NGRAM_SIZE}"))
        .withColumns({"head": reverse(head), "tail": tail})
        .selectExpr(
            "*",
            "votes_start - length(head) AS start",
            "votes_end + length(tail) AS end",
        )
        .withColumn("edits", when(is_candidate, edit_distance))
        .selectExpr(
            *_DOCUMENT_COLUMNS,
            *_TEMPLATE_COLUMNS,
            "votes_start",
            "votes_end",
            "start",
            "end",
            "label",
            "name",
            "1 - edits / size(words) AS similarity",
            "size(words) - 2 * edits AS merit",
            "(edits <= max_edits) IS TRUE AS is_found",
        )
    )


def _encode_words(words_expr: str) -> Column:
    """Encode words using the template's ``letters``, with '?' for words not in the template."""
    char_expr = "substr('?' || letters, int(array_position(words, word)) + 1, 1)"
    return expr(f"array_join(transform({words_expr}, word -> {char_expr}), '')")


def _best_matching_prefix(words_expr: str, target_expr: str) -> Column:
    """Return the shortest prefix of the encoded words with minimum edit distance to the target.

    ``target_expr`` is the remaining part of the template. Prefixes over twice its length are
    skipped because they would score worse than the empty prefix.
    """

    def find_best_prefix(encoded: Column) -> Column:
        def score_prefix(length: Column) -> Column:
            prefix = left(encoded, length)
            return struct(
                levenshtein(prefix, expr(target_expr)).alias("edits"),
                prefix.alias("start"),
            )

        return array_min(transform(sequence(lit(0), F.length(encoded)), score_prefix))[
            "start"
        ]

    return evaluate_once(
        _encode_words(f"slice({words_expr}, 1, 2 * length({target_expr}))"),
        find_best_prefix,
    )


def _resolve_overlaps(spans_df: DataFrame) -> DataFrame:
    """Mark only the best overlapping notice as found, as related licenses differ by a few words."""
    is_notice = (col("is_found") & ~col("is_exact")).eqNullSafe(True)
    window = Window.partitionBy(*_DOCUMENT_COLUMNS).orderBy(
        "votes_start", "votes_end", "template_no"
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    max_previous_end = F.max(when(is_notice, col("votes_end"))).over(preceding_window)
    overlap_window = Window.partitionBy(*_DOCUMENT_COLUMNS, is_notice, "passage")
    rank = row_number().over(
        overlap_window.orderBy(desc("merit"), "template_no", "start")
    )
    return (
        spans_df.withColumn(
            "opens_passage", when(col("votes_start") < max_previous_end, 0).otherwise(1)
        )
        .withColumn("passage", F.sum("opens_passage").over(window))
        .withColumn("is_found", when(is_notice, rank == 1).otherwise(col("is_found")))
    )
