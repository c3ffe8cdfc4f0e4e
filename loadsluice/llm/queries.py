"""Queries that run each operator with its production settings on a full corpus table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from loadsluice.llm.byte_bpe import read_ranks, round_trip
from loadsluice.llm.decontamination import find_contamination
from loadsluice.llm.html_extraction import extract_main_text
from loadsluice.llm.language_id import fit_language_model
from loadsluice.llm.nn_descent import group_similar_embeddings
from loadsluice.llm.quality import THRESHOLD, QualityModel, fit_quality_model
from loadsluice.llm.secret_scan import BASE_SECRET_PATTERNS, scan_secrets
from loadsluice.llm.simhash import near_duplicate_groups
from loadsluice.llm.substring_dedup import deduplicate_substrings
from loadsluice.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory `<corpus_dir>/<table>.parquet`."""
    return spark.read.parquet(f"{corpus_dir}/{table}.parquet")


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = read_corpus_table(spark, corpus_dir, "pages").select(
        "page_id", "url", "html"
    )
    return extract_main_text(pages).select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def token_round_trip(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return round_trip(_read_texts(spark, corpus_dir), read_ranks()).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, and its group's smallest id."""
    return group_similar_embeddings(read_corpus_table(spark, corpus_dir, "embeddings"))


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents is held out from training."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    is_held_out = _is_in_fold(0, of=5)
    model = fit_language_model(docs.where(~is_held_out))
    return model.predict(docs.select("doc_id", "text")).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of its base pattern matches."""
    base_kinds = [pattern.kind for pattern in BASE_SECRET_PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end))
        return array_join(spans, ",")

    return scan_secrets(_read_texts(spark, corpus_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(_read_texts(spark, corpus_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def corpus_quality_model(spark: SparkSession, corpus_dir: str) -> QualityModel:
    """Fit a quality model on the corpus's labelled documents, holding out a quarter of them."""
    train_docs = _read_texts(spark, corpus_dir).where(~_is_in_fold(2, of=4))
    return fit_quality_model(train_docs, read_corpus_table(spark, corpus_dir, "labels"))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it meets `THRESHOLD`."""
    return (
        corpus_quality_model(spark, corpus_dir)
        .score(_read_texts(spark, corpus_dir))
        .select(
            "doc_id",
            _is_in_fold(2, of=4).alias("held_out"),
            "score",
            (col("score") >= THRESHOLD).cast("int").alias("predicted"),
        )
    )


def benchmark_overlap(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items they match."""
    items = read_corpus_table(spark, corpus_dir, "benchmark")
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(_read_texts(spark, corpus_dir), items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Deduplicate passages. Return each document's removed word count and remaining-text digest."""
    return deduplicate_substrings(_read_texts(spark, corpus_dir)).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule, if any."""
    pages = read_corpus_table(spark, corpus_dir, "pages").select("page_id", "url")
    return classify_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def _read_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return read_corpus_table(spark, corpus_dir, "documents").select("doc_id", "text")


def _is_in_fold(fold: int, of: int) -> Column:
    """Test if `doc_id` hashes to `fold`. Null ids give null, so are in neither train nor holdout."""
    return crc32(col("doc_id").cast("string")) % of == fold
