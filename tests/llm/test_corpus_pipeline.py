import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import collect_sorted, generate_text
from txnrisk.llm.tokenizer import WORD_BPE, resolve_tokenizer_path

# Synthetic benchmark item and corpus.
BENCHMARK_ITEM = generate_text(15, 1_000)
LONG_TEXT = generate_text(50_000, 1)
TEXTS = [
    LONG_TEXT,
    LONG_TEXT + " ta",
    generate_text(80, 2),
    generate_text(80, 2),
    f"{generate_text(80, 3)} {BENCHMARK_ITEM}",
    BENCHMARK_ITEM,
]
TEXTS += [None, "", "123 456", generate_text(80, 4)]


def write_corpus(corpus_dir, texts: list) -> str:
    columns = {
        "doc_id": pa.array(range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(
            [None if i == 9 else "xx" for i in range(len(texts))], pa.string()
        ),
        "source": pa.nulls(len(texts), pa.string()),
        "n_chars": pa.array([text and len(text) or None for text in texts], pa.int64()),
    }
    pq.write_table(pa.table(columns), corpus_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


def test_chained_stages_keep_expected_documents(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, TEXTS)
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    docs = docs.union(docs.filter("doc_id = 2")).selectExpr(
        "*", "1 AS score", "2 AS fingerprint"
    )
    input_dtypes, ids_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert (
            docs.dtypes == input_dtypes
            and not docs.filter("n_chars != length(text)").count()
        )
        stage(spark, docs, corpus_dir).write.parquet(f"{corpus_dir}/{name}")
        docs = spark.read.parquet(f"{corpus_dir}/{name}")
        ids_by_stage.append([row["doc_id"] for row in collect_sorted(docs)])
    assert ids_by_stage == [
        [0, 1, 2, 2, 3, 4, 5, 9],
        [0, 2, 4, 5, 9],
        [0, 2, 4, 9],
        [0, 2, 4, 9],
    ]


def test_run_tokenises_cleaned_texts(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_BPE))
    rows = collect_sorted(corpus_pipeline.run(spark, write_corpus(tmp_path, TEXTS)))
    for row, text in zip(
        rows, [LONG_TEXT, *(generate_text(80, seed) for seed in (2, 3, 4))], strict=True
    ):
        decoded = tokenizer.decode(
            tokenizer.encode(text, add_special_tokens=False).ids, False
        )
        assert row["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
