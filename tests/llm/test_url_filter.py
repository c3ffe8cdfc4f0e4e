"""Tests for URL rules and the n-gram models that classify unmatched URLs. All hosts are fake."""

from __future__ import annotations

import random

import numpy as np
import pytest

from loadsluice.llm.queries import URL_RULES, url_verdicts
from loadsluice.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    fit_url_model,
    classify_urls,
    fit_platt_scaling,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import write_tables, create_df, add_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string"
TOPICS = {
    BLOCK: "casino pills jackpot bets loans".split(),
    ALLOW: "library museum garden".split(),
}


def generate_urls(verdict: str, domain: str, n: int) -> list[str]:
    rng = random.Random(verdict + domain)
    word_triples = (rng.choices(TOPICS[verdict], k=3) for _ in range(n))
    return [
        f"https://{a}-{b}.{domain}/{c}/{rng.randrange(999)}" for a, b, c in word_triples
    ]


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    long_path = "/de/" + "x" * 10**6
    cases = [
        ("http://A.Example.NET/en/x?q#f", "a.example.net", "/en/x", "example.net/en/"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/"),
        ("x://net/\n", "net", "/\n", "net/"),
        ("http://example.net?a=/en/", "example.net", "", None),
        ("http://example.net:80/", "example.net:80", "/", None),
        ("http://Éa.org/fr/://b.net/", "Éa.org", "/fr/://b.net/", "org/fr/"),
        (f"http://example.com{long_path}", "example.com", long_path, "example.com/de/"),
        ("example.net/en/", "", "", None),
        ("", "", "", None),
        *[(None, "", "", None)] * 2,
    ]
    pages_df = create_df(spark, [(None, case[0]) for case in cases], PAGE_SCHEMA)
    classified_df = url_verdicts(spark, write_tables(tmp_path, pages=pages_df))
    assert_rows_equal(
        classified_df.select("host", "path", "rule"), [case[1:] for case in cases]
    )
    verdicts_by_rule = {str(rule): {rule.verdict} for rule in URL_RULES} | {
        None: {ALLOW, BLOCK}
    }
    assert all(
        row.verdict in verdicts_by_rule[row.rule] for row in classified_df.collect()
    )


def test_unmatched_urls_are_classified_by_model(spark):
    rules = [Rule(BLOCK, "bad.test"), Rule(ALLOW, "good.test")]
    expected = {
        url: verdict
        for verdict in TOPICS
        for url in generate_urls(verdict, "new.invalid", 50)
    }
    training_urls = generate_urls(BLOCK, "bad.test", 300) + generate_urls(
        ALLOW, "good.test", 300
    )
    classified_df = classify_urls(
        create_df(spark, enumerate([*training_urls, *expected]), PAGE_SCHEMA),
        rules,
        block_from=0.5,
    )
    assert {
        row.url: row.verdict for row in classified_df.where("rule IS NULL").collect()
    } == expected


@pytest.mark.parametrize("max_grams", [40, 10_000])
def test_conditional_probabilities_sum_to_one(spark, max_grams):
    examples = [
        (url, verdict)
        for verdict in TOPICS
        for url in generate_urls(verdict, "test", 20)
    ]
    model = fit_url_model(
        create_df(spark, examples, "url string, verdict string"), max_grams=max_grams
    )
    for context in b"casin", b"zzzin", b"\xff" * 5:
        context_keys = (
            int.from_bytes(b"\1" + context[5 - order :] + b"\0") for order in range(6)
        )
        probabilities = np.exp(
            model.blocked.log_chances([key + np.arange(256) for key in context_keys])
        )
        assert probabilities.sum() == pytest.approx(1)


@pytest.mark.parametrize("max_grams", [0, 300])
def test_in_memory_ngram_limit_does_not_affect_scores(spark, max_grams):
    examples = [
        (url, verdict)
        for verdict in TOPICS
        for url in generate_urls(verdict, "test", 60)
    ]
    examples_df = create_df(spark, examples, "url string, verdict string")
    unseen_urls = [
        url for verdict in TOPICS for url in generate_urls(verdict, "new.invalid", 20)
    ]
    edge_case_urls = [
        None,
        "",
        "É://\0\n",
        "a://b/" + "casino" * 50_000,
        *[examples[0][0]] * 600,
    ]
    pages_df = add_conflicting_columns(
        create_df(spark, enumerate(unseen_urls + edge_case_urls), PAGE_SCHEMA),
        "ratio",
        "facts",
        "url_id",
    )
    low_limit_df, high_limit_df = (
        fit_url_model(examples_df, max_grams=n).score(pages_df)
        for n in (max_grams, 10**9)
    )
    assert low_limit_df.columns == high_limit_df.columns
    assert sorted(low_limit_df.drop("url").collect()) == sorted(
        high_limit_df.drop("url").collect()
    )


def test_platt_scaling_recovers_logistic_coefficients():
    scores = np.linspace(-3, 3, 61)
    positive_counts = 1e6 / (1 + np.exp(1 - 2 * scores))
    coefficients = fit_platt_scaling(
        np.r_[scores, scores],
        np.repeat([1.0, 0.0], 61),
        np.r_[positive_counts, 1e6 - positive_counts],
    )
    assert coefficients == pytest.approx([2, -1], abs=1e-3)


def test_handles_no_rules_empty_input_and_conflicting_columns(spark):
    pages_df = add_conflicting_columns(
        create_df(spark, [(1, "a://b/c")], PAGE_SCHEMA), "host", "verdict", "ratio"
    )
    row = classify_urls(pages_df, []).first()
    assert (row.host, row.verdict, row.block_score, row.row) == (
        "b",
        ALLOW,
        0.5,
        "mine",
    )
    assert classify_urls(pages_df.limit(0), URL_RULES).count() == 0
