"""Pipeline that turns raw documents into training-ready token ids.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the data directory. Every stage except the last preserves the schema of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.llm.bpe import encode_documents
from txnrisk.llm.decontamination import remove_leaks
from txnrisk.llm.language_id import fit_language_model, filter_by_language
from txnrisk.llm.queries import token_digests
from txnrisk.llm.simhash import drop_near_duplicates
from txnrisk.llm.tables import BENCHMARK, DOCUMENTS
from txnrisk.llm.tokenizer import WORD_BPE, resolve_tokenizer_path
from txnrisk.sources.workspace import ScratchTable, scratch_scope


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages.

    Drops null texts, texts without letters and texts in an unseen script. A document's own ``lang``
    may be null, but all rows are dropped if no document has one. A tie between languages counts as
    low confidence. Texts are never truncated, duplicate rows are kept or dropped together, extra
    columns are preserved regardless of name, and empty input yields empty output.
    """
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null and blank texts count as duplicates of each other. One row is kept per id, and all rows
    with a null id are kept. Texts are never truncated, extra columns are preserved regardless of
    name, and empty input yields empty output.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove benchmark passages from the texts and drop fully contaminated documents.

    ``n_chars`` is recomputed for modified texts. Other rows, including null texts, are unchanged.
    Texts are never truncated, duplicate rows are cleaned identically, extra columns are preserved
    regardless of name, and empty input yields empty output.
    """
    return remove_leaks(docs, BENCHMARK.read(spark, sf_dir), length="n_chars")


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text.

    Null or empty texts produce no tokens, and there is no length limit. Duplicate rows and rows
    with a null id are all returned, extra columns are ignored, and empty input yields empty output.
    """
    encoded = encode_documents(docs, resolve_tokenizer_path(WORD_BPE), decode=True)
    return encoded.select("doc_id", "n_tokens", *token_digests(), "token_ids")


STAGES = [
    ("language_id", identify_languages),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each output as Parquet."""
    docs = DOCUMENTS.read(spark, sf_dir)
    current_table = None
    for _, stage in STAGES:
        with scratch_scope():
            previous_table, current_table = current_table, ScratchTable(
                stage(spark, docs, sf_dir)
            )
        docs = current_table.rows
        if previous_table:
            previous_table.drop()
    return docs
