"""Predefined jobs with the signature ``job(spark, data_dir)``, each over a full corpus table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from txnrisk.llm.bpe import encode_documents
from txnrisk.llm.cross_entropy import cross_entropy_difference
from txnrisk.llm.decontamination import find_leaks
from txnrisk.llm.html_extraction import extract_main_text
from txnrisk.llm.language_id import fit_language_model
from txnrisk.llm.license_scan import scan_licenses
from txnrisk.llm.license_texts import BASE_PHRASES
from txnrisk.llm.prefix_forest import nearest_neighbours
from txnrisk.llm.simhash import near_duplicate_groups
from txnrisk.llm.source_divergence import source_divergence
from txnrisk.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from txnrisk.llm.token_counts import count_tokens
from txnrisk.llm.token_files import read_token_files, write_token_files
from txnrisk.llm.tokenizer import BYTE_BPE, WORD_BPE, resolve_tokenizer_path
from txnrisk.operators.skew import skew_safe_left_join

CONTEXT_TOKENS = 512
QUERY_ID_MODULUS = 20
HOLDOUT_MODULUS = 5


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and hash the leaked item ids."""
    leaks = find_leaks(DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir))
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against those labelled high-quality and not toxic; lower is better."""
    good_labels = LABELS.read(spark, data_dir).filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    target_ids = good_labels.select("doc_id", lit(True).alias("wanted")).distinct()
    documents = skew_safe_left_join(
        DOCUMENTS.read(spark, data_dir).select("doc_id", "text"), target_ids, ["doc_id"]
    )
    return cross_entropy_difference(documents, col("wanted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    extracted = extract_main_text(PAGES.read(spark, data_dir))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_words")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = EMBEDDINGS.read(spark, data_dir)
    return nearest_neighbours(
        embeddings.filter(col("vec_id") % QUERY_ID_MODULUS == 0), embeddings
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, and read back each document's offset and checksum."""
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE, tokenizer_dir)
    output_path = write_token_files(
        DOCUMENTS.read(spark, data_dir), tokenizer_path, output_dir
    )
    tokenized = read_token_files(spark, output_path)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(DOCUMENTS.read(spark, data_dir))
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_BPE, tokenizer_dir)
    encoded = encode_documents(
        DOCUMENTS.read(spark, data_dir), tokenizer_path, decode=True
    )
    return encoded.select("doc_id", "n_tokens", *token_digests())


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained on the corpus with a 20% holdout."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % HOLDOUT_MODULUS == 0
    documents = DOCUMENTS.read(spark, data_dir).withColumn("held_out", held_out)
    predictions = fit_language_model(documents.filter(~col("held_out"))).predict(
        documents
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "familiarity")


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 512-token context window."""
    counts = count_tokens(
        DOCUMENTS.read(spark, data_dir), resolve_tokenizer_path(BYTE_BPE, tokenizer_dir)
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, highest similarity and base phrase match positions."""

    def join_labels(findings_col: str) -> Column:
        return array_join(sort_array(array_distinct(f"{findings_col}.label")), ",")

    base_findings = F.filter(
        "licenses", lambda finding: finding["name"].isin(list(BASE_PHRASES))
    )
    return (
        scan_licenses(DOCUMENTS.read(spark, data_dir))
        .withColumn("base", base_findings)
        .select(
            "doc_id",
            "n_words",
            size("base").cast("long").alias("n_base"),
            array_min("base.start").alias("first_word"),
            array_max("base.start").alias("last_word"),
            join_labels("base").alias("base_labels"),
            join_labels("licenses").alias("labels"),
            zeroifnull(array_max("licenses.similarity")).alias("score"),
        )
    )


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's distance to others in the same language and its 50 most distinctive terms."""
    return source_divergence(DOCUMENTS.read(spark, data_dir))


def token_digests() -> list[Column]:
    return [
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
