"""Tests for secret scanning and redaction. All keys and passwords are fake."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import pytest

from loadsluice.llm.queries import secret_spans
from loadsluice.llm.secret_scan import AllowList, scan_secrets, window_entropies
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    digest,
    write_tables,
    create_df,
    build_edge_case_rows,
    add_conflicting_columns,
)

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RANDOM_KEY = "q7Zp2LxV9mKd4RtY8bNc3HwJ6sGf"


def find_base_spans(text: str) -> list[tuple]:
    matches = [
        ("assign", m)
        for m in re.finditer(f"(?ai){SECRET_ASSIGNMENT_PATTERN}", text)
        if len(m[2]) >= 8
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


def test_base_findings_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "Token",
        "API_KEY",
        "paſswd",
        "toKen",
        "=",
        ": ",
        "'",
        " ",
        "🙂",
        "AKIA",
        "Z9" * 6,
    ]
    fragments += ["0a" * 8, "abc", "secret=", "\n"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(300)
    ] + build_edge_case_rows()
    expected = []
    for doc_id, text in rows:
        spans = find_base_spans(text or "")
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        expected.append(
            (doc_id, *counts, digest(",".join("%s:%d:%d" % span for span in spans)))
        )
    assert all(any(row[column] for row in expected) for column in (1, 2, 3))
    findings_df = secret_spans(
        spark, write_tables(tmp_path, documents=create_df(spark, rows))
    )
    assert_rows_equal(findings_df.drop("spans"), expected)


def test_sliding_window_entropy_matches_brute_force():
    text = "".join(random.Random(0).choices("aaabbcdef012", k=3000))
    counts = (Counter(text[i : i + 20]).values() for i in range(len(text) - 19))
    expected = [-sum(n / 20 * math.log2(n / 20) for n in window) for window in counts]
    assert list(window_entropies(text, 20)) == pytest.approx(expected)


def test_redacts_random_keys_of_unknown_format(spark):
    rng = random.Random(0)
    alphabets = [string.ascii_letters + "0123456789+/", "0123456789ABCDEF"]
    alphabets += [string.ascii_uppercase + "234567"]
    keys = ["".join(rng.choices(alphabet, k=40)) for alphabet in alphabets * 100]
    scanned_df = scan_secrets(
        create_df(spark, enumerate(f"use {key}, please" for key in keys))
    )
    assert scanned_df.where(
        "redacted_text = 'use [SECRET], please'"
    ).count() >= 0.98 * len(keys)


def test_redacts_short_single_case_alphanumeric_keys(spark):
    rng = random.Random(0)
    alphabets = [string.ascii_lowercase, string.ascii_uppercase] * 200
    keys = [
        "".join(rng.choices(letters + string.digits, k=22)) for letters in alphabets
    ]
    scanned_df = scan_secrets(create_df(spark, enumerate(keys)))
    assert scanned_df.where("redacted_text = '[SECRET]'").count() >= 0.95 * len(keys)


def test_does_not_flag_benign_strings(spark):
    benign_texts = [
        "Zwölfboxkaempferjagdquerverbindungsstrasse and AbstractSingletonProxyFactoryBean",
        "https://docs.invalid/guides/2024/how-to-fix-quick_brown_jumpy-VIEWS/part3",
        "123e4567-e89b-42d3-a456-9c6f14174b0d and 4026083977531332",
        f"sha256-{RANDOM_KEY} or data:image/png;base64,{RANDOM_KEY}",
        string.ascii_letters,
    ]
    assert (
        scan_secrets(create_df(spark, enumerate(benign_texts)))
        .where("size(secrets) > 0")
        .isEmpty()
    )


def test_detects_padded_key_unless_allowlisted(spark):
    docs_df = create_df(
        spark, [(1, f"{'x' * 100}{RANDOM_KEY}{'x' * 100} token={RANDOM_KEY}")]
    )
    padded_span, assignment_span = scan_secrets(docs_df).first().secrets
    assert (
        padded_span.kind == "entropy_base64"
        and 90 < padded_span.start <= 100
        and 128 <= padded_span.end < 138
    )
    assert scan_secrets(
        docs_df, allowed=AllowList(part=[RANDOM_KEY])
    ).first().secrets == [assignment_span]


def test_redaction_handles_nulls_empty_input_and_conflicting_columns(spark):
    redacted_by_text = {
        None: None,
        "": "",
        f'é token = "{"0f" * 20}".': 'é token = "[SECRET]".',
    }
    docs_df = add_conflicting_columns(
        create_df(spark, enumerate(redacted_by_text)), "secrets", "redacted_text"
    )
    assert_rows_equal(
        scan_secrets(docs_df).select("text", "redacted_text"), redacted_by_text.items()
    )
    assert scan_secrets(docs_df.limit(0)).count() == 0
