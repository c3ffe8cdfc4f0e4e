"""Tests for the quality classifier, including accuracy on held-out documents."""

from __future__ import annotations

import subprocess
import sys
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from loadsluice.llm.quality import (
    RIDGE,
    fit_quality_model,
    fit_isotonic_curve,
    compute_text_statistics,
)
from loadsluice.llm.queries import quality_scores
from tests.llm.corpus import (
    write_tables,
    create_df,
    generate_low_quality_text,
    build_edge_case_rows,
    generate_prose,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
DOCS = [
    (
        doc_id,
        (
            generate_prose(doc_id, 20 + doc_id)
            if doc_id % 5
            else generate_low_quality_text(doc_id)
        ),
    )
    for doc_id in range(300)
]
TRUE_LABELS = {doc_id: int(doc_id % 5 > 0) for doc_id in range(300)}


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    held_out_ids = {doc_id for doc_id in TRUE_LABELS if crc32(b"%d" % doc_id) % 4 == 2}
    labels = [
        (doc_id, 1 - label if doc_id in held_out_ids else label)
        for doc_id, label in TRUE_LABELS.items()
    ]
    labels += [*labels[:9], (None, 0), (1, None), (1, 7), (99_999, 0)]
    docs_df = create_df(spark, DOCS + build_edge_case_rows())
    data_dir = write_tables(
        tmp_path, documents=docs_df, labels=create_df(spark, labels, LABEL_SCHEMA)
    )
    rows = quality_scores(spark, data_dir).collect()

    assert len(rows) == docs_df.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    predictions = {
        row.doc_id: row.predicted
        for row in rows
        if row.held_out and row.doc_id in TRUE_LABELS
    }
    assert predictions == {doc_id: TRUE_LABELS[doc_id] for doc_id in held_out_ids}


def test_distributed_ridge_regression_matches_local_solution(spark):
    model = fit_quality_model(
        create_df(spark, DOCS), create_df(spark, TRUE_LABELS.items(), LABEL_SCHEMA)
    )
    features = model.features(
        compute_text_statistics(pa.array(text.encode() for _, text in DOCS))
    )
    labels = np.array(list(TRUE_LABELS.values()))
    regularized_gram = features.T @ features + RIDGE * np.eye(features.shape[1])
    expected = np.linalg.solve(regularized_gram, features.T @ (labels - labels.mean()))
    assert model.weights == pytest.approx(expected, abs=1e-6)

    docs_df = add_conflicting_columns(create_df(spark, DOCS[:10]), "score")
    filtered_df = model.keep_good(docs_df)
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.where("score = 'mine'").count() == 8
    )
    assert dict(model.score(docs_df).dtypes)["score"] == "double"


def test_unlabelled_documents_and_id_integer_width_do_not_affect_model(spark):
    labels = list(TRUE_LABELS.items())[:40]
    labelled_only_model = fit_quality_model(
        create_df(spark, DOCS[:40]), create_df(spark, labels, LABEL_SCHEMA)
    )
    full_corpus_model = fit_quality_model(
        create_df(spark, DOCS), create_df(spark, labels, "doc_id int, quality int")
    )
    assert full_corpus_model.weights == pytest.approx(
        labelled_only_model.weights, abs=1e-6
    )


def test_isotonic_regression_pools_adjacent_violators():
    scores, probabilities = fit_isotonic_curve(
        [(0, 1, 0, 2), (2, 3, 3, 4), (4, 4, 1, 4), (5, 6, 2, 2)]
    )
    assert (scores.tolist(), probabilities.tolist()) == (
        [0, 1, 2, 4, 5, 6],
        [0, 0, 0.5, 0.5, 1, 1],
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1), ([(1, 1)], 1), ([(1, 0), (2, 0)], 0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = create_df(spark, [*DOCS[:5], (9, None)])
    model = fit_quality_model(docs_df, create_df(spark, labels, LABEL_SCHEMA))
    assert {row.score for row in model.score(docs_df).collect()} == {score}
    assert model.score(docs_df.limit(0)).count() == 0


def test_ridge_inverse_completes_after_fork_in_new_process(pytestconfig):
    statements = [
        "import subprocess, numpy",
        "from loadsluice.llm.quality import N_FEATURES, RIDGE, ridge_inverse",
        "subprocess.run('true', preexec_fn=lambda: None)",
        "ridge_inverse(numpy.ones((N_FEATURES, N_FEATURES)), RIDGE)",
    ]
    command = [sys.executable, "-c", "; ".join(statements)]
    subprocess.run(command, cwd=pytestconfig.rootpath, check=True, timeout=60)
