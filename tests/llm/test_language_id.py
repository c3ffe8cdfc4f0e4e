"""Tests for language identification, including accuracy on held-out documents."""

from __future__ import annotations

from zlib import crc32

import numpy as np

from loadsluice.llm.language_id import fit_language_model
from loadsluice.llm.queries import document_languages
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    SYLLABLES,
    TEXT_SCHEMA,
    write_tables,
    create_df,
    build_edge_case_rows,
    generate_prose,
    add_conflicting_columns,
)

LABELLED_SCHEMA = f"{TEXT_SCHEMA}, lang string"
DOCS = [
    (doc_id, generate_prose(doc_id, 8 + doc_id % 50, lang), lang)
    for doc_id, lang in enumerate([*SYLLABLES] * 70)
]


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    expected = {
        doc_id: lang for doc_id, _, lang in DOCS if crc32(b"%d" % doc_id) % 5 == 0
    }
    docs = [
        (doc_id, text, "zz" if doc_id in expected else lang)
        for doc_id, text, lang in DOCS
    ]
    docs += [(*row, None) for row in build_edge_case_rows()]
    data_dir = write_tables(tmp_path, documents=create_df(spark, docs, LABELLED_SCHEMA))
    rows = document_languages(spark, data_dir).collect()

    assert len(rows) == len(docs)
    assert all(
        0 <= row.score <= 1 and row.lang_pred in {*SYLLABLES, "und"} for row in rows
    )
    assert {
        r.doc_id: r.lang_pred for r in rows if r.held_out and r.doc_id < 1000
    } == expected


def test_rejects_unknown_scripts_and_marks_texts_without_letters_undetermined(spark):
    model = fit_language_model(create_df(spark, DOCS, LABELLED_SCHEMA))
    texts = [
        generate_prose("new", 50, "bb"),
        "это совсем другой язык",
        None,
        "",
        "12 ?! \u0301",
    ]
    docs_df = add_conflicting_columns(
        create_df(spark, enumerate(texts)), "score", "lang_pred"
    )
    known_row, unknown_script_row, *no_letter_rows = sorted(
        model.predict(docs_df).collect()
    )
    assert (known_row.lang_pred, known_row.rejected) == (
        "bb",
        False,
    ) and known_row.score > 0.99
    assert unknown_script_row.lang_pred in SYLLABLES and unknown_script_row.rejected
    assert {(row.lang_pred, row.score, row.rejected) for row in no_letter_rows} == {
        ("und", 0, True)
    }


def test_prediction_uses_full_text_of_long_document(spark):
    text = f"{generate_prose('opening', 50_000, 'aa')} {generate_prose('rest', 150_000, 'cc')}"
    model = fit_language_model(create_df(spark, DOCS, LABELLED_SCHEMA))
    assert model.predict(create_df(spark, [(1, text)])).first().lang_pred == "cc"


def test_accepts_monolingual_text_after_training_on_mixed_language_text(spark):
    mixed_docs = [
        (doc_id, f"{text} {generate_prose(-doc_id, 10, 'aa')}", lang)
        for doc_id, text, lang in DOCS
    ]
    unseen_docs = [(0, generate_prose("fresh", 60, lang), lang) for lang in SYLLABLES]
    predictions_df = fit_language_model(
        create_df(spark, mixed_docs, LABELLED_SCHEMA)
    ).predict(create_df(spark, unseen_docs, LABELLED_SCHEMA))
    assert predictions_df.where("rejected OR lang_pred != lang").isEmpty()


def test_bounded_sample_ignores_row_order_and_duplicates_and_keeps_rare_languages(
    spark,
):
    rows = [row for row in DOCS if row[2] != "cc" or row[0] < 3]
    baseline_model, reordered_model = (
        fit_language_model(
            create_df(spark, training_rows, LABELLED_SCHEMA), max_sample_bytes=3000
        )
        for training_rows in (rows, rows[::-1] * 2)
    )
    assert baseline_model.languages == sorted(SYLLABLES) and np.array_equal(
        baseline_model.logits, reordered_model.logits
    )


def test_predicts_undetermined_without_training_examples(spark):
    model = fit_language_model(
        create_df(spark, [(1, "words", None), (2, None, "aa")], LABELLED_SCHEMA)
    )
    assert_rows_equal(
        model.predict(create_df(spark, [(1, "words")])),
        [(1, "words", "und", 0.0, True)],
    )
    assert model.predict(create_df(spark, [])).count() == 0
