"""Classify text quality with Gaussian kernel ridge regression on document-level statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate the kernel. Each partition computes
partial sums of the normal equations, Spark aggregates them, and the driver solves only that
fixed-size system, so training uses every labelled text. Ridge scores are calibrated to
probabilities by isotonic regression on leave-one-out scores, which have a closed form for ridge.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, floor, stddev_pop, struct, xxhash64

from loadsluice.llm.batches import (
    Columns,
    as_matrix,
    iter_chunks,
    map_chunks,
    map_partitions,
    matrix_to_list_array,
    offsets_to_segment_ids,
    find_run_offsets,
    to_utf8_bytes,
    with_computed_columns,
)
from loadsluice.llm.bloom import BloomFilter
from loadsluice.llm.text_arrays import (
    TokenizedTexts,
    to_code_points,
    decoded,
    map_characters,
    build_translation_table,
)
from loadsluice.operators.spread import salted_join
from loadsluice.session import materialize

THRESHOLD = 0.7
N_FEATURES = 256
RIDGE = 0.01
# Kernel bandwidth, in standard deviations of each input feature.
BANDWIDTH = 6.0
SCORE_BINS = 500

CHARACTER_KINDS = (
    "lower",
    "upper",
    "digit",
    "space",
    "newline",
    "pause",
    "exclaim",
    "symbol",
)
FEATURE_NAMES = (
    *(f"{kind}_share" for kind in CHARACTER_KINDS),
    "brevity",
    "log_word_length",
    "stutter_share",
    "repeated_word_share",
    "repeated_pair_share",
    "repeated_phrase_share",
)
TRANSLATION_TABLE = build_translation_table(fold_case=True)


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to vectors whose dot products approximate a Gaussian kernel."""

    center: np.ndarray
    frequencies: np.ndarray

    @staticmethod
    def drawn(
        center: np.ndarray, stddev: np.ndarray, n_features: int
    ) -> FourierFeatures:
        samples = np.random.default_rng(0).normal(size=(len(center), n_features // 2))
        return FourierFeatures(
            center, samples / (BANDWIDTH * np.maximum(stddev, 0.05)[:, None])
        )

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = (statistics - self.center) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` and an isotonic calibration curve from `raw_scores` to `probabilities`."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the `score` column, the predicted probability of label 1.

        It depends only on the full text, so identical texts score equally. Null scores as empty.
        """

        def compute_scores(texts: pa.Array) -> Columns:
            scores = (self.features(compute_text_statistics(texts)) * self.weights).sum(
                axis=1
            )
            return (
                np.interp(scores, self.raw_scores, self.probabilities)
                .clip(0, 1)
                .round(9),
            )

        return with_computed_columns(
            docs, to_utf8_bytes(text_col), compute_scores, "score double"
        )

    def keep_good(
        self, docs: DataFrame, text_col: str = "text", threshold: float = THRESHOLD
    ) -> DataFrame:
        """Return the rows of `docs` that score at least `threshold`, with columns unchanged."""
        rows = docs.select(col(text_col).alias("text"), struct("*").alias("row"))
        return self.score(rows).where(col("score") >= threshold).select("row.*")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    n_features: int = N_FEATURES,
    ridge: float = RIDGE,
) -> QualityModel:
    """Fit a quality model on all `docs` labelled 0 or 1 in `labels`.

    Other labels and null ids are ignored, and multiple labels for an id are averaged. Examples are
    deduplicated by text and label. With no training examples, every text scores 1.
    """
    texts = docs.select(col(id_col).alias("id"), to_utf8_bytes(text_col).alias("text"))
    label_id = col(id_col).try_cast(texts.schema["id"].dataType)
    mean_labels = materialize(
        labels.select(
            label_id.alias("id"), col(label_col).cast("double").alias("label")
        )
        .where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(avg("label").alias("label"))
    )
    featurized = materialize(_featurize_labelled_texts(texts, mean_labels))
    examples = materialize(
        salted_join(featurized, mean_labels, ["id"]).drop("id").distinct()
    )
    stat_cols = [col("statistics")[i] for i in range(len(FEATURE_NAMES))]
    prior, center, stddev = examples.select(
        avg("label"), array(*map(avg, stat_cols)), array(*map(stddev_pop, stat_cols))
    ).first()
    if prior is None:
        features = FourierFeatures.drawn(
            np.zeros(len(stat_cols)), np.ones(len(stat_cols)), 2
        )
        return QualityModel(features, np.zeros(2), np.zeros(1), np.ones(1))

    features = FourierFeatures.drawn(np.array(center), np.array(stddev), n_features)
    gram, moment = _build_normal_equations(examples, features, prior)
    inverse = ridge_inverse(gram, ridge)
    weights = inverse @ moment

    def score_leave_one_out(batch: pa.RecordBatch) -> Iterator[Columns]:
        design = features(as_matrix(batch["statistics"]))
        label = batch["label"].to_numpy()
        leverage = ((design @ inverse) * design).sum(axis=1)
        yield ((design @ weights - leverage * (label - prior)) / (1 - leverage)).clip(
            -2, 2
        ), label

    bins = (
        map_chunks(examples, score_leave_one_out, "raw double, label double")
        .groupBy(floor(col("raw") * SCORE_BINS).alias("bin"))
        .agg(F.min("raw"), F.max("raw"), F.sum("label"), F.count("*"))
        .collect()
    )
    return QualityModel(
        features, weights, *fit_isotonic_curve([row[1:] for row in sorted(bins)])
    )


def ridge_inverse(gram: np.ndarray, ridge: float) -> np.ndarray:
    """Invert the symmetric matrix `gram + ridge * I` by eigendecomposition.

    Avoid `inv` and `solve`: the threaded LU in OpenBLAS 0.3.30 deadlocks after a fork, and
    PySpark forks to start its JVM.
    """
    return np.linalg.pinv(gram + ridge * np.eye(len(gram)), hermitian=True)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute a row of `FEATURE_NAMES` per text. Ratios are square-rooted to stabilize variance."""
    code_points, offsets = to_code_points(decoded(texts))
    n_texts = len(texts)
    n_kinds = len(CHARACTER_KINDS)
    kinds = map_characters(
        code_points, lambda char: CHARACTER_KINDS.index(_classify_char(char)), np.uint8
    )
    kind_counts = np.bincount(
        offsets_to_segment_ids(offsets) * n_kinds + kinds, minlength=n_texts * n_kinds
    )
    kind_ratios = (
        kind_counts.reshape(n_texts, n_kinds) / np.maximum(np.diff(offsets), 1)[:, None]
    )

    words = TokenizedTexts(texts.to_pylist(), TRANSLATION_TABLE)
    n_words = np.maximum(words.counts, 1)
    bigram_starts = words.window_starts(2)
    adjacent_repeats = bigram_starts[
        words.hashes[bigram_starts] == words.hashes[bigram_starts + 1]
    ]
    return np.column_stack(
        [
            np.sqrt(kind_ratios),
            1 / np.sqrt(words.counts + 1),
            np.log1p(np.diff(offsets) / n_words),
            np.sqrt(
                np.bincount(words.text_of[adjacent_repeats], minlength=n_texts)
                / n_words
            ),
            *(
                np.sqrt(_count_local_repeats(words, ngram_size) / n_words)
                for ngram_size in (1, 2, 5)
            ),
        ]
    )


def fit_isotonic_curve(
    bins: list[tuple[float, float, float, int]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on sorted (min score, max score, label sum, count) bins."""
    pools: list[tuple[float, float, float, int]] = []
    for low, high, total, count in bins:
        while pools and pools[-1][2] * count >= total * pools[-1][3]:
            low, _, pooled_total, pooled_count = pools.pop()
            total = total + pooled_total
            count = count + pooled_count
        pools.append((low, high, total, count))
    table = np.array(pools)
    return table[:, :2].ravel(), np.repeat(table[:, 2] / table[:, 3], 2)


def _featurize_labelled_texts(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute `statistics` for labelled texts and Bloom filter false positives, with no shuffle."""
    id_hash = xxhash64("id").alias("id_hash")
    bloom_filter = BloomFilter.of(labels.select(id_hash), "id_hash")

    def featurize(batch: pa.RecordBatch) -> Iterator[Columns]:
        batch = batch.take(bloom_filter.passing(batch["id_hash"].to_numpy()))
        if len(batch):
            yield batch["id"], batch["digest"], matrix_to_list_array(
                compute_text_statistics(batch["text"])
            )

    id_type = texts.schema["id"].dataType.simpleString()
    return map_chunks(
        texts.select("*", id_hash, xxhash64("text").alias("digest")),
        featurize,
        f"id {id_type}, digest bigint, statistics array<double>",
    )


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    n_features = 2 * features.frequencies.shape[1]

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        system = np.zeros((n_features, n_features + 1))
        for batch in iter_chunks(batches):
            design = features(as_matrix(batch["statistics"]))
            system += design.T @ np.column_stack(
                [design, batch["label"].to_numpy() - prior]
            )
        flat_indices = np.flatnonzero(np.triu(system))
        yield flat_indices, system.flat[flat_indices]

    totals = (
        map_partitions(examples, compute_partial_sums, "cell int, value double")
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
    )
    system = np.zeros((n_features, n_features + 1))
    system.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return system[:, :-1] + np.triu(system[:, :-1], 1).T, system[:, -1]


def _count_local_repeats(
    words: TokenizedTexts, ngram_size: int, block_size: int = 128
) -> np.ndarray:
    """Count each text's repeated n-grams within blocks of `block_size` words to avoid length bias."""
    starts = words.window_starts(ngram_size)
    block_starts = starts - (starts - words.bounds[words.text_of[starts]]) % block_size
    short_hashes = (words.gram_hashes(ngram_size)[starts] >> np.uint64(32)).view(
        np.int64
    )
    keys = np.sort(block_starts << 32 | short_hashes)
    repeats = np.delete(keys, find_run_offsets(keys)[:-1]) >> 32
    return np.bincount(words.text_of[repeats], minlength=len(words.counts))


def _classify_char(char: str) -> str:
    if char.isspace():
        return "newline" if char == "\n" else "space"
    if char in ".,;:'\"()-，。、’“”":
        return "pause"
    if char in "!?":
        return "exclaim"
    if unicodedata.category(char)[0] in "LM":
        return "upper" if char.isupper() else "lower"
    return "digit" if char.isnumeric() else "symbol"
