"""Corpus pipeline: quality filtering, deduplication, decontamination, redaction and tokenization.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
`sf_dir` is the corpus directory containing the `documents`, `labels` and `benchmark` tables. All
stages except the last return the `documents` columns; any extra columns are dropped. Null text is
treated as empty, nulls in other columns are preserved, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from loadsluice.llm.byte_bpe import encode_texts, read_ranks
from loadsluice.llm.decontamination import drop_contaminated
from loadsluice.llm.queries import corpus_quality_model, read_corpus_table
from loadsluice.llm.secret_scan import scan_secrets
from loadsluice.llm.simhash import drop_near_duplicates
from loadsluice.session import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labels. Duplicates get the same result."""
    return corpus_quality_model(spark, sf_dir).keep_good(_select_document_columns(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash cluster, keeping a single copy of the row with the smallest id."""
    return drop_near_duplicates(_select_document_columns(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a passage from a benchmark item."""
    return drop_contaminated(
        _select_document_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars`. Rows without secrets are unchanged."""
    docs = _select_document_columns(docs)
    redacted_cols = {"text": col("redacted_text"), "n_chars": length("redacted_text")}
    updates = {
        name: when(size("secrets") > 0, value).otherwise(col(name))
        for name, value in redacted_cols.items()
        if name in docs.columns
    }
    return scan_secrets(docs).withColumns(updates).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids` and `n_tokens` to every row."""
    return encode_texts(_select_document_columns(docs), read_ranks())


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result, and return the tokenized documents."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select([name for name in DOCUMENT_COLUMNS if name in docs.columns])
