"""Rule-based URL filtering, with a fallback classifier for URLs that match no rule.

The rules label the training data for two character-level language models, one for allowed URLs and
one for blocked URLs. Each is a variable-order Markov model over bytes with Witten-Bell smoothing,
with n-grams counted by Spark over the full training set. A URL's `ratio` is its per-byte
log-likelihood ratio under the two models. Platt scaling, fitted on a holdout set, converts it to
the probability that the URL should be blocked.

Counts for frequent contexts are sent to every task. The rest stay in a table that is joined to the
URLs, so scoring uses all counts regardless of model size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    floor,
    lit,
    log2,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    shiftright,
    struct,
    translate,
    when,
    xxhash64,
)

from loadsluice.llm.batches import (
    Columns,
    lengths_to_offsets,
    map_chunks,
    offsets_to_segment_ids,
    sum_segments,
    flatten_struct,
    temp_column_name,
    to_utf8_bytes,
    with_computed_columns,
)
from loadsluice.operators.spread import salted_join
from loadsluice.session import materialize

ALLOW, BLOCK = "allow", "block"
BLOCK_THRESHOLD = 0.9
MAX_CONTEXT_LENGTH = 5
# Maximum number of n-grams held in memory; the rest are looked up by join. Does not affect scores.
MAX_NGRAMS = 1_000_000
HOLDOUT_INTERVAL = 5
RATIO_BINS = 100
URL_CHUNK_BYTES = 1 << 18

_SCORES_SCHEMA = "ratio double, block_score double"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks URLs on `host` and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}, not {self.verdict}")

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class MarkovModel:
    """Byte n-gram counts, with each context's total (`totals`) and distinct next bytes (`kinds`).

    An n-gram's bytes are packed into an integer after a leading 1, so its context is `gram >> 8`.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray

    @staticmethod
    def of(ngrams: np.ndarray, counts: np.ndarray) -> MarkovModel:
        order = np.argsort(ngrams)
        contexts, inverse, n_successors = np.unique(
            ngrams >> 8, return_inverse=True, return_counts=True
        )
        return MarkovModel(
            ngrams[order],
            counts[order],
            contexts,
            np.bincount(inverse, counts),
            n_successors,
        )

    @staticmethod
    def of_joined(ngram_stats: pa.StructArray, is_blocked: bool) -> MarkovModel:
        """Build a partial model for one class from the output of `_with_rare_ngram_stats`."""
        class_stats = ngram_stats.filter(
            ngram_stats.field("is_blocked").to_numpy(zero_copy_only=False) == is_blocked
        )
        ngrams, counts, totals, n_successors = (
            column.to_numpy() for column in class_stats.flatten()[1:]
        )
        unique_ngrams, ngram_idx = np.unique(ngrams, return_index=True)
        contexts, context_idx = np.unique(ngrams >> 8, return_index=True)
        return MarkovModel(
            unique_ngrams,
            counts[ngram_idx],
            contexts,
            totals[context_idx],
            n_successors[context_idx],
        )

    def log_chances(
        self, ngrams_by_order: list[np.ndarray], *other_shards: MarkovModel
    ) -> np.ndarray:
        """Return the log-probability of each byte, given its n-grams of every order.

        Unseen contexts back off to the lower order. `other_shards` hold additional contexts of the
        same model.
        """
        probs = np.full(len(ngrams_by_order[0]), 1 / 256)
        shards = (self, *other_shards)
        for ngrams in ngrams_by_order:
            unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
            counts = sum(
                _lookup_sorted(shard.grams, shard.counts, unique_ngrams)
                for shard in shards
            )
            totals = sum(
                _lookup_sorted(shard.contexts, shard.totals, unique_ngrams >> 8)
                for shard in shards
            )
            n_successors = sum(
                _lookup_sorted(shard.contexts, shard.kinds, unique_ngrams >> 8)
                for shard in shards
            )
            n_successors = np.maximum(n_successors, 1)
            probs = (counts[inverse] + n_successors[inverse] * probs) / (
                totals + n_successors
            )[inverse]
        return np.log(probs)


@dataclass(frozen=True)
class UrlModel:
    """Two language models and a linear map from their log-likelihood ratio to block log-odds.

    `allowed` and `blocked` hold the frequent contexts. The `rare` table holds the rest, if any.
    """

    allowed: MarkovModel
    blocked: MarkovModel
    slope: float = 0.0
    intercept: float = 0.0
    rare: DataFrame | None = None

    def score(self, pages: DataFrame, url_col: str = "url") -> DataFrame:
        """Add or overwrite the `ratio` and `block_score` columns. Null URLs are treated as empty."""
        in_memory_model = replace(self, rare=None)
        compute = partial(_score_urls, model=in_memory_model)
        url = to_utf8_bytes(url_col).alias("url")
        if self.rare is None:
            return with_computed_columns(
                pages, struct(url), compute, _SCORES_SCHEMA, URL_CHUNK_BYTES
            )
        urls = _with_rare_ngram_stats(
            pages.select(url).distinct(), in_memory_model, self.rare
        )
        scores = with_computed_columns(
            urls, struct("url", "facts"), compute, _SCORES_SCHEMA, URL_CHUNK_BYTES
        )
        keyed_pages = pages.select(url, struct("*").alias("row"))
        scored = salted_join(
            keyed_pages, materialize(scores.drop("facts")), ["url"], "left"
        )
        output_cols = ["ratio", "block_score"]
        result_col = temp_column_name()
        return flatten_struct(
            scored.select("row.*", struct(*output_cols).alias(result_col)),
            result_col,
            output_cols,
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    url_col: str = "url",
    model: UrlModel | None = None,
    block_from: float = BLOCK_THRESHOLD,
) -> DataFrame:
    """Assign a verdict to every row, adding the columns of `apply_rules` and `UrlModel.score`.

    A URL that matches no rule is blocked if its score is at least `block_from`. If no `model` is
    given, one is trained on the URLs that match a rule. Identical URLs get the same verdict.
    """
    urls = pages.select(col(url_col).alias("url"), struct("*").alias("row"))
    labeled = apply_rules(urls, rules)
    prediction = when(col("block_score") >= block_from, BLOCK).otherwise(ALLOW)
    scored = (model or fit_url_model(labeled)).score(labeled)
    scored = scored.withColumn("verdict", coalesce("verdict", prediction))
    output_cols = scored.drop("url", "row").columns
    result_col = temp_column_name()
    return flatten_struct(
        scored.select("row.*", struct(*output_cols).alias(result_col)),
        result_col,
        output_cols,
    )


def apply_rules(
    pages: DataFrame, rules: Sequence[Rule], url_col: str = "url"
) -> DataFrame:
    """Add `host`, `path`, and the longest matching `rule` and its `verdict` (null if none match).

    The host runs from the first `://` to the next `/`, `?` or `#`, with A-Z lowercased. The path
    runs from there to `?` or `#`. Both are empty if the URL is null or has no `://`. Rules of equal
    length take precedence in list order. Existing columns with the output names are overwritten.
    """
    url, url_pattern = (
        coalesce(col(url_col).cast("string"), lit("")),
        "://([^/?#]*)([^?#]*)",
    )
    host = translate(
        regexp_extract(url, url_pattern, 1), ascii_uppercase, ascii_lowercase
    )
    pages = pages.withColumns(
        {"host": host, "path": regexp_extract(url, url_pattern, 2)}
    )

    def match_rule(rule: Rule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        rule_struct = struct(
            lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        return when(host_matches & col("path").startswith(rule.path), rule_struct)

    longest_first = sorted(rules, key=lambda rule: -len(str(rule)))
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    result_col = temp_column_name()
    best_match = coalesce(*map(match_rule, longest_first), no_match)
    return flatten_struct(
        pages.withColumn(result_col, best_match), result_col, ["rule", "verdict"]
    )


def fit_url_model(
    examples: DataFrame,
    url_col: str = "url",
    verdict_col: str = "verdict",
    max_grams: int = MAX_NGRAMS,
) -> UrlModel:
    """Train a model on the distinct URLs labeled allow or block.

    No n-grams are pruned. The most frequent contexts, up to `max_grams` n-grams in total, are held
    in memory. The rest are materialized to scratch space, which the model must not outlive.
    Calibration requires both classes in the holdout set; otherwise every URL scores 0.5.
    """
    urls = materialize(
        examples.where(col(verdict_col).isin(ALLOW, BLOCK))
        .select(
            to_utf8_bytes(url_col).alias("url"),
            (col(verdict_col) == BLOCK).alias("is_blocked"),
        )
        .distinct()
    )
    is_holdout = pmod(xxhash64("url"), lit(HOLDOUT_INTERVAL)) == 0
    frequent_counts, rare_counts = _split_counts_by_frequency(
        urls.where(~is_holdout), max_grams
    )
    is_blocked, ngrams, counts = (
        column.to_numpy() for column in frequent_counts.toArrow().columns
    )
    allowed, blocked = (
        MarkovModel.of(ngrams[mask], counts[mask]) for mask in (~is_blocked, is_blocked)
    )
    model = UrlModel(allowed, blocked, rare=rare_counts)
    bins = (
        model.score(urls.where(is_holdout))
        .groupBy(F.round(col("ratio") * RATIO_BINS) / RATIO_BINS, "is_blocked")
        .count()
        .collect()
    )
    if len({row.is_blocked for row in bins}) < 2:
        return model
    slope, intercept = fit_platt_scaling(*np.array(sorted(bins), float).T)
    return replace(model, slope=slope, intercept=intercept)


def fit_platt_scaling(
    values: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the slope and intercept of a logistic regression on smoothed labels (Platt, 1999)."""
    n_positive = counts @ labels
    n_negative = counts @ (1 - labels)
    targets = np.where(
        labels, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design, coefs = np.column_stack([values, np.ones(len(values))]), np.zeros(2)

    def log_loss(coefs: np.ndarray) -> float:
        return counts @ (np.logaddexp(0, design @ coefs) - targets * (design @ coefs))

    for _ in range(50):
        probs = _sigmoid(design @ coefs)
        hessian = (design.T * counts * probs * (1 - probs)) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (counts * (probs - targets)))
        coefs = min(
            (coefs - step / 2**n_halvings for n_halvings in range(12)), key=log_loss
        )
    return coefs


def _split_counts_by_frequency(
    urls: DataFrame, max_grams: int
) -> tuple[DataFrame, DataFrame | None]:
    """Count n-grams and split them into frequent and rare tables by context frequency.

    The frequent table has one row per n-gram and at most `max_grams` rows. The rare table has one
    row per remaining class and context, with up to 256 entries in `counts`, or is None if no
    contexts remain.
    """
    schema = "is_blocked boolean, gram bigint, count bigint"
    context_total = F.sum("count").over(
        Window.partitionBy("is_blocked", shiftright("gram", 8))
    )
    ngram_counts = materialize(
        map_chunks(urls, _count_ngrams, schema, URL_CHUNK_BYTES)
        .groupBy("is_blocked", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("level", floor(8 * log2(context_total)))
    )
    level_sizes = sorted(ngram_counts.groupBy("level").count().collect(), reverse=True)
    cumulative_sizes = accumulate(size for _, size in level_sizes)
    frequent_levels = [
        level
        for (level, _), total in zip(level_sizes, cumulative_sizes)
        if total <= max_grams
    ]
    is_frequent = col("level").isin(frequent_levels)
    frequent_counts = ngram_counts.where(is_frequent).drop("level")
    if len(frequent_levels) == len(level_sizes):
        return frequent_counts, None
    counts = map_from_entries(collect_list(struct("gram", "count")))
    return frequent_counts, materialize(
        ngram_counts.where(~is_frequent)
        .groupBy("is_blocked", shiftright("gram", 8).alias("context"))
        .agg(
            counts.alias("counts"),
            F.sum("count").alias("total"),
            F.count("*").alias("kinds"),
        )
    )


def _with_rare_ngram_stats(
    urls: DataFrame, in_memory_model: UrlModel, rare_counts: DataFrame
) -> DataFrame:
    """Add a `facts` column with the n-gram and context counts of each URL's distinct rare n-grams."""
    urls = materialize(urls.withColumn("url_id", monotonically_increasing_id()))
    find_missing = partial(_find_missing_ngrams, model=in_memory_model)
    schema = "url_id bigint, gram bigint"
    missing_ngrams = map_chunks(urls, find_missing, schema, URL_CHUNK_BYTES)
    matched = salted_join(
        missing_ngrams.withColumn("context", shiftright("gram", 8)),
        rare_counts,
        ["context"],
    )
    count = expr("nvl(try_element_at(counts, gram), 0) AS count")
    stats_struct = struct("is_blocked", "gram", count, "total", "kinds")
    stats_by_url = matched.groupBy("url_id").agg(
        collect_list(stats_struct).alias("facts")
    )
    return urls.join(stats_by_url, "url_id", "left").drop("url_id")


def _find_missing_ngrams(rows: pa.RecordBatch, model: UrlModel) -> Iterator[Columns]:
    """Yield each URL's distinct n-grams whose context is missing from either in-memory model."""
    ngrams_by_order, bounds = _extract_ngrams(rows["url"].to_pylist())
    ids = rows["url_id"].to_numpy()
    url_idx = offsets_to_segment_ids(bounds)
    for ngrams in ngrams_by_order:
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        is_missing = np.zeros(len(unique_ngrams), bool)
        for class_model in model.allowed, model.blocked:
            is_missing |= (
                _lookup_sorted(
                    class_model.contexts, class_model.totals, unique_ngrams >> 8
                )
                == 0
            )
        pairs = np.unique((url_idx * len(unique_ngrams) + inverse)[is_missing[inverse]])
        yield ids[pairs // len(unique_ngrams)], unique_ngrams[
            pairs % len(unique_ngrams)
        ]


def _score_urls(rows: pa.StructArray, model: UrlModel) -> Columns:
    """Compute each URL's log-likelihood ratio and block score, using the `facts` field if present."""
    urls, *rare_stats = rows.flatten()
    ngrams_by_order, bounds = _extract_ngrams(urls.to_pylist())
    allowed_log_probs, blocked_log_probs = (
        class_model.log_chances(
            ngrams_by_order,
            *(MarkovModel.of_joined(s.flatten(), is_blocked) for s in rare_stats),
        )
        for class_model, is_blocked in ((model.allowed, False), (model.blocked, True))
    )
    ratios = sum_segments(blocked_log_probs - allowed_log_probs, bounds) / np.diff(
        bounds
    )
    return ratios, _sigmoid(model.slope * ratios + model.intercept).round(9)


def _extract_ngrams(urls: list[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-grams of each order ending at every byte or end marker, and the URL offsets."""
    padded = [bytes(MAX_CONTEXT_LENGTH) + url.lower() + b"\n" for url in urls]
    data = np.frombuffer(b"".join(padded), np.uint8).astype(np.int64)
    lengths = [len(url) + 1 for url in urls]
    padding = np.repeat(np.arange(1, len(urls) + 1) * MAX_CONTEXT_LENGTH, lengths)
    positions = np.arange(len(padding)) + padding
    packed = 0
    ngrams_by_order = []
    for order in range(MAX_CONTEXT_LENGTH + 1):
        packed = packed | data[positions - order] << 8 * order
        ngrams_by_order.append(packed | 1 << 8 * (order + 1))
    return ngrams_by_order, lengths_to_offsets(lengths)


def _count_ngrams(rows: pa.RecordBatch) -> Iterator[Columns]:
    is_blocked = rows["is_blocked"].to_numpy(zero_copy_only=False)
    for label in (False, True):
        ngrams_by_order, _ = _extract_ngrams(
            rows["url"].filter(is_blocked == label).to_pylist()
        )
        ngrams, counts = np.unique(np.concatenate(ngrams_by_order), return_counts=True)
        yield np.full(len(ngrams), label), ngrams, counts


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up each query key in the sorted `keys` and return its value, or 0 if it is missing."""
    if not len(keys):
        return np.zeros(len(query_keys))
    positions = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    return np.where(keys[positions] == query_keys, values[positions], 0)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
