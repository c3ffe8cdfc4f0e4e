"""End-to-end tests for the corpus pipeline. All credentials are fake."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from loadsluice.llm.byte_bpe import decode_tokens, read_ranks
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    write_tables,
    create_df,
    generate_low_quality_text,
    generate_prose,
    add_conflicting_columns,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary files"
)

CLEAN_DOCS = {doc_id: generate_prose(doc_id, 30 + 5 * doc_id) for doc_id in range(120)}
LOW_QUALITY_DOCS = {
    doc_id: generate_low_quality_text(doc_id) for doc_id in range(200, 260)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[7], 301: CLEAN_DOCS[100].replace(". ", ".  ", 1)}
CONTAMINATED_DOCS = {
    302: f"{generate_prose('before')} {generate_prose('item', 12)} {generate_prose('after')}"
}
DOCS_WITH_SECRETS = {
    303: f"{generate_prose('secret', 900)} password: hunter2hunter2 {generate_prose('rest')}"
}


def documents(spark, rows):
    return create_df(
        spark,
        [(doc_id, text, None, "web", text and len(text) or 0) for doc_id, text in rows],
        DOCUMENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS)) for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
    ]
    rows = [
        *(
            CLEAN_DOCS
            | LOW_QUALITY_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
            | DOCS_WITH_SECRETS
        ).items(),
        (3, CLEAN_DOCS[3]),
    ]
    return write_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=documents(spark, rows),
        labels=create_df(spark, labels, "doc_id bigint, quality int"),
        benchmark=create_df(
            spark, [(1, generate_prose("item", 30))], "item_id bigint, text string"
        ),
    )


def test_drops_bad_documents_redacts_secrets_and_preserves_clean_documents(
    spark, folder
):
    expected = CLEAN_DOCS | {
        303: DOCS_WITH_SECRETS[303].replace("hunter2hunter2", "[SECRET]")
    }
    result_df = decode_tokens(corpus_pipeline.run(spark, folder), read_ranks())
    assert_rows_equal(
        result_df.select("doc_id", "text", "n_chars", "decoded"),
        [(doc_id, text, len(text), text.encode()) for doc_id, text in expected.items()],
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_extra_columns_and_empty_input(
    spark, folder, name, stage
):
    docs_df = documents(
        spark, [*enumerate(EDGE_CASE_TEXTS), (None, CLEAN_DOCS[50]), (None, None)]
    )
    result_df = stage(
        spark, add_conflicting_columns(docs_df, "score", "secrets", "token_ids"), folder
    )
    added_columns = ["token_ids", "n_tokens"] if name == "byte_bpe" else []
    assert (
        result_df.drop(*added_columns).dtypes == docs_df.dtypes
        and result_df.columns[5:] == added_columns
    )
    assert (None, CLEAN_DOCS[50]) in {
        (row.doc_id, row.text) for row in result_df.collect()
    }
    assert stage(spark, docs_df.limit(0), folder).count() == 0
