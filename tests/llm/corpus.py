"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t\r\v\f ",
    "one",
    "one",
    "Two  words ",
    "It's 3.14, isn't it?  They'll say 'no'... ''s\n\n  Indented\r\nlines\tand tabs \n",
    "İSTANBUL ΟΔΥΣΣΕΥΣ Straße café cafe\u0301 \u0301alone",
    "no\u00a0break \u00a0 \n \u2003wide\u3000space\u0085next \u2028 \x1c\x1f\x00 ends",
    "日本語の文章です。 한국어 문장 🙂👩‍👩‍👧 ٣٤٥ ½",
    "before  <|endoftext|> after<|endoftext|><|startoftext|>x <|ENDOFTEXT|> <|endof",
    "12345 67 !!! ???",
    "x" * 3_000,
]


def generate_text(
    n_words: int, seed: int, syllables: str = "ta ne ro mi ku sa lo vi de"
) -> str:
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_mixed_texts() -> list[str | None]:
    """Return edge-case texts, typical texts, and one longer than any slice or chunk in tests."""
    return [
        *EDGE_CASE_TEXTS,
        *(generate_text(60, seed) for seed in range(30)),
        generate_text(60_000, 99),
    ]


def table(spark: SparkSession, partitions: int = 2, **columns) -> DataFrame:
    return spark.createDataFrame(pa.table(columns)).coalesce(partitions)


def documents(
    spark: SparkSession, texts: list, *extra_columns: str, ids=None
) -> DataFrame:
    """Build a DataFrame of ids and texts, adding ``extra_columns`` to test name collisions."""
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    extra_data = {
        name: pa.array(["extra"] * len(texts), pa.string()) for name in extra_columns
    }
    return table(spark, doc_id=ids, text=pa.array(texts, pa.string()), **extra_data)


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return df.toArrow().sort_by(key).to_pylist()
