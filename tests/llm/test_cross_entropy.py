import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import collect_sorted, documents, generate_text
from txnrisk.llm.cross_entropy import cross_entropy_difference
from txnrisk.llm.queries import quality_scores
from txnrisk.llm.tables import LABELS

PRIOR = 5.0


def count_ngrams(words: list[str], order: int) -> Counter:
    spans = ((i, i + n) for n in range(1, order + 1) for i in range(len(words) - n + 1))
    return Counter(tuple(words[start:end]) for start, end in spans)


def reference_cross_entropy(
    words: list[str], counts: Counter, scale: float, vocab_size: int, order: int
) -> float:
    n_tokens = sum(n for ngram, n in counts.items() if len(ngram) == 1)
    loss = 0.0
    for end, word in enumerate(words, 1):
        prob = (scale * counts[word,] + 1) / (scale * n_tokens + vocab_size)
        for n in range(2, min(order, end) + 1):
            ngram = tuple(words[end - n : end])
            prob = (scale * counts[ngram] + PRIOR * prob) / (
                scale * counts[ngram[:-1]] + PRIOR
            )
        loss -= math.log2(prob)
    return loss / len(words)


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_implementation(spark, many_levels, order):
    texts = [
        None,
        "",
        " \n",
        "One",
        "ÉTÉ été",
        *[generate_text(40, seed % 25) for seed in range(30)],
    ]
    texts.append(generate_text(20_000, 7))
    docs = documents(spark, texts, "key", "is_target", "score")
    is_target = when(col("doc_id") != 5, col("doc_id") % 3 == 0)
    scored = cross_entropy_difference(
        docs, is_target, order=order, prior=PRIOR, chunk_bytes=2_000
    )

    corpus = [(text or "").lower().split() for text in texts]
    counts = [count_ngrams(words, order) for words in corpus]
    target_docs, distinct_docs = (
        set(map(tuple, subset)) for subset in (corpus[::3], corpus)
    )
    target_counts, background_counts = (
        sum((count_ngrams(words, order) for words in subset), Counter())
        for subset in (target_docs, distinct_docs)
    )
    scale = sum(map(len, target_docs)) / sum(map(len, distinct_docs))
    vocab_size = len(set().union(*corpus))
    for row, words, doc_counts in zip(
        collect_sorted(scored), corpus, counts, strict=True
    ):
        expected = [None] * 3
        if words:
            leave_one_out = (
                target_counts - doc_counts
                if tuple(words) in target_docs
                else target_counts
            )
            target_entropy = reference_cross_entropy(
                words, leave_one_out, 1, vocab_size, order
            )
            background_entropy = reference_cross_entropy(
                words, background_counts - doc_counts, scale, vocab_size, order
            )
            expected = pytest.approx(
                [
                    target_entropy,
                    background_entropy,
                    target_entropy - background_entropy,
                ]
            )
        assert [
            row["target_entropy"],
            row["background_entropy"],
            row["score"],
        ] == expected
        assert (row["n_tokens"], row["is_target"]) == (
            len(words),
            row["doc_id"] % 3 == 0,
        )


@pytest.mark.parametrize("texts", [[], ["no target", "no target"]])
def test_scores_are_null_without_target_documents(spark, texts):
    docs = documents(spark, texts, ids=[None] * len(texts))
    scores = [row.score for row in cross_entropy_difference(docs, lit(False)).collect()]
    assert scores == [None] * len(texts)


def test_low_quality_documents_score_worse_than_high_quality(spark, sample_dir):
    labels = LABELS.read(spark, sample_dir)
    labelled = quality_scores(spark, sample_dir).join(labels, "doc_id").toPandas()
    bad_scores, good_scores = (
        labelled.score[labelled.quality == quality].to_numpy() for quality in (0, 1)
    )
    assert np.mean(bad_scores[:, None] > good_scores) > 0.8
