from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import collect_sorted, documents, generate_text, table
from tests.support import get_physical_plan
from txnrisk.llm import language_id
from txnrisk.llm.language_id import (
    CharNgramHasher,
    fit_language_model,
    filter_by_language,
)
from txnrisk.llm.queries import language_predictions
from txnrisk.llm.tables import DOCUMENTS

# Two synthetic languages that share one syllable.
SYLLABLES = {"north": "ka tu ma", "south": "ré lo ma"}
EXAMPLES = [
    (generate_text(12, seed, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for seed in (1, 2)
]
EXAMPLES += [EXAMPLES[0], (None, "north"), ("never learned", None), (None, "west")]


def grams_of(text: str) -> Counter:
    normalised = "".join(char if char.isalpha() else " " for char in text.lower())
    padded = " ".join(["", *normalised.split(), ""])
    return Counter(
        padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    )


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*EXAMPLES)
    return fit_language_model(
        table(spark, text=texts, lang=labels), grams=CharNgramHasher(3, 20)
    )


def test_posteriors_match_reference_naive_bayes(spark, model):
    texts = ["Ma!", "m", "KA, lo", "tu ré ma", "x"]
    examples_by_lang = {
        lang: [t for t, label in EXAMPLES if t and label == lang] for lang in SYLLABLES
    }
    lang_counts = [
        sum(map(grams_of, examples), Counter())
        for examples in examples_by_lang.values()
    ]
    vocab_size = len(lang_counts[0] + lang_counts[1])
    predictions = model.predict(documents(spark, texts, "score", "lang"))
    assert "Exchange" not in get_physical_plan(predictions)
    for row, text in zip(collect_sorted(predictions), texts, strict=True):
        scores = np.array(
            [len(examples) for examples in examples_by_lang.values()], float
        )
        for ngram in grams_of(text).elements():
            scores *= [
                (counts[ngram] + 0.5) / (counts.total() + 0.5 * vocab_size)
                for counts in lang_counts
            ]
        assert row["lang_pred"] == list(SYLLABLES)[scores.argmax()]
        assert row["score"] == pytest.approx(scores.max() / scores.sum(), rel=1e-4)


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    texts = ["", "a", generate_text(40, 1), "", "b c", generate_text(9, 2)]

    def aggregate_counts() -> Counter:
        chunks = CharNgramHasher().counts(texts)
        return sum(
            (
                Counter(dict(zip(zip(rows, buckets), counts)))
                for rows, buckets, counts in chunks
            ),
            Counter(),
        )

    baseline = aggregate_counts()
    monkeypatch.setattr(language_id, "CHARACTERS_AT_ONCE", 7)
    assert aggregate_counts() == baseline and baseline.total() == sum(
        grams_of(text).total() for text in texts
    )


def test_rejects_texts_without_known_language(spark, model):
    long_text = generate_text(300_000, 3, SYLLABLES["south"])
    texts = [
        None,
        "",
        "12 !? \u0301",
        "совсем другое письмо",
        "kakatu tuka",
        "kakatu tuka",
        long_text,
    ]
    docs = documents(spark, texts, "row", "lang_pred")
    predictions = collect_sorted(model.predict(docs).drop("text"))
    assert [(row["lang_pred"], row["score"]) for row in predictions[:3]] == [
        ("und", 0.0)
    ] * 3
    assert [row["lang_pred"] for row in predictions[4:]] == ["north", "north", "south"]
    assert collect_sorted(filter_by_language(docs, model)) == collect_sorted(docs)[4:]
    assert (
        collect_sorted(filter_by_language(docs, model, languages=["north"]))
        == collect_sorted(docs)[4:6]
    )


def test_breaks_language_ties_alphabetically(spark):
    tied_model = fit_language_model(
        table(spark, text=["same", "same"], lang=["b", "a"])
    )
    (row,) = tied_model.predict(documents(spark, ["same"])).collect()
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_empty_tables(spark, model):
    assert model.predict(documents(spark, [])).collect() == []
    empty_column = pa.array([], pa.string())
    empty_model = fit_language_model(table(spark, text=empty_column, lang=empty_column))
    assert empty_model.predict(documents(spark, ["words"])).first().lang_pred == "und"


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    predictions = language_predictions(spark, sample_dir).where("held_out")
    labelled = predictions.join(DOCUMENTS.read(spark, sample_dir), "doc_id").toPandas()
    assert len(labelled) > 100 and (labelled.lang == labelled.lang_pred).mean() > 0.98
