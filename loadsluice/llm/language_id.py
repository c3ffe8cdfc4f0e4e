"""Identify a text's language from the mean of its hashed subword embeddings (Joulin et al., 2017).

The mean embedding feeds a linear softmax classifier. Embeddings and classifier are trained with SGD
on a bounded sample, split into passages of varying length. Passages from held-out texts are used to
fit a temperature that decreases as the subword count grows, and predictions with a low calibrated
probability are rejected. Training and calibration both allow for label noise, such as quotations in
another language. Prediction reads whole texts and requires no shuffle.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    make_valid_utf8,
    octet_length,
    row_number,
    xxhash64,
)

from loadsluice.llm.batches import (
    Columns,
    sum_segments,
    to_utf8_bytes,
    with_computed_columns,
)
from loadsluice.llm.text_arrays import SPACE, to_code_points, decoded, map_characters
from loadsluice.operators.flat_map import batched_by_size
from loadsluice.operators.spread import salted_join
from loadsluice.session import materialize

UNDETERMINED = "und"
MAX_TEXTS_PER_LANGUAGE = 1000
MAX_SAMPLE_TEXTS = 20_000
MAX_SAMPLE_BYTES = 3 << 20

HASH_BITS = 17
HASH_FACTOR = 0x9E3779B1
MAX_SUBWORD_LENGTH = 4
EMBEDDING_DIM = 16
LEARNING_RATE = 8.0
EPOCHS = 2
MIN_STEPS = 5000
PASSAGE_WORDS = (1, 2, 4, 8, 16, 32, 64)
# Cap the subword count used for temperature scaling at roughly that of the longest passages.
MAX_EVIDENCE = 2000
HOLDOUT_INTERVAL = 8
# Assumed fraction of passages that are unrelated to their source text's label.
LABEL_NOISE_RATE = 0.1
MIN_SCORE = 0.8

# Subwords never span whitespace, so long texts can be split there and summed chunk by chunk.
CHUNK_CHARS = 1 << 18
_CHUNK_PATTERN = re.compile(rf"(?s).{{1,{CHUNK_CHARS}}}\S*")


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier whose `logits` are subword embeddings projected by the linear layer.

    Averaging commutes with that layer, so prediction needs only this language-by-subword table.
    """

    languages: list[str]
    logits: np.ndarray
    sharpness: float = 1.0
    evidence_power: float = 0.0
    min_score: float = MIN_SCORE

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the most likely language `lang_pred`, its probability `score`, and a `rejected` flag.

        A prediction is rejected if its calibrated score is below `min_score`, e.g. for an unseen
        script. Null texts and texts with no letters are labeled `und`, scored 0 and rejected, as
        are all texts if the model has no languages. Ties are broken alphabetically. Existing
        columns with these three names are replaced.
        """
        schema = "lang_pred string, score double, rejected boolean"
        return with_computed_columns(
            docs, to_utf8_bytes(text_col), self._predict, schema
        )

    def _predict(self, texts: pa.Array) -> Columns:
        if not self.languages:
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            )
        strings = decoded(texts)
        has_letter = np.array([any(map(str.isalpha, text)) for text in strings])
        probs = self._chances(*self._averages(strings))
        labels = np.where(
            has_letter, np.array(self.languages)[probs.argmax(axis=1)], UNDETERMINED
        )
        scores = np.where(has_letter, probs.max(axis=1), 0).round(9)
        return labels.tolist(), scores, scores < self.min_score

    def _averages(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean logits and subword count of each text."""
        totals = np.zeros((len(texts), len(self.languages)))
        counts = np.zeros(len(texts))
        chunks = (
            (i, chunk)
            for i, text in enumerate(texts)
            for chunk in _CHUNK_PATTERN.findall(text)
        )
        for batch in batched_by_size(chunks, lambda item: len(item[1]), CHUNK_CHARS):
            text_indices, strings = map(list, zip(*batch))
            for buckets, offsets in _hash_subwords(strings):
                logit_sums = np.column_stack(
                    [sum_segments(row.take(buckets), offsets) for row in self.logits]
                )
                np.add.at(totals, text_indices, logit_sums)
                np.add.at(counts, text_indices, np.diff(offsets))
        return totals / np.maximum(counts, 1)[:, None], counts

    def _chances(self, mean_logits: np.ndarray, counts: np.ndarray) -> np.ndarray:
        length_scale = (np.minimum(counts, MAX_EVIDENCE) / 100) ** self.evidence_power
        return _softmax(mean_logits * self.sharpness * length_scale[:, None])


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    max_texts_per_language: int = MAX_TEXTS_PER_LANGUAGE,
    max_sample_bytes: int = MAX_SAMPLE_BYTES,
) -> LanguageModel:
    """Train a model on a sample of the labeled rows that contain at least one letter.

    Whole texts are sampled in hash order, round-robin across languages, up to
    `max_texts_per_language`, `MAX_SAMPLE_TEXTS` and `max_sample_bytes`. The sample is deduplicated,
    and the model doesn't depend on row order or partitioning.
    """
    sample = _sample_training_texts(
        docs, text_col, label_col, max_texts_per_language, max_sample_bytes
    )
    languages = sorted({label for _, label, _ in sample})
    rng = np.random.default_rng(0)
    training, holdout = [], []
    for rank, label, text in sample:
        passages = [
            (passage, languages.index(label)) for passage in _split_passages(text, rng)
        ]
        (training if rank % HOLDOUT_INTERVAL else holdout).extend(passages)
    model = LanguageModel(languages, _train_sgd(training, len(languages), rng))
    return _calibrate(model, holdout) if holdout else model


def _sample_training_texts(
    docs: DataFrame,
    text_col: str,
    label_col: str,
    max_per_language: int,
    max_bytes: int,
) -> list[tuple[int, str, str]]:
    texts = docs.select(
        col(label_col).cast("string").alias("label"),
        make_valid_utf8(col(text_col).cast("string")).alias("text"),
    ).withColumn("digest", xxhash64("text"))
    candidates = materialize(
        texts.where(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
        .select("label", "digest", octet_length("text").alias("size"))
        .distinct()
    )
    # Estimate each row's rank from its hash, so the window only has to sort the lowest hashes.
    estimated_rank = (col("digest") / 2.0**64 + 0.5) * col("count")
    ranked_rows = (
        salted_join(candidates, candidates.groupBy("label").count(), ["label"])
        .where(estimated_rank <= 1.2 * max_per_language + 50)
        .select(candidates.columns)
        .withColumn(
            "turn", row_number().over(Window.partitionBy("label").orderBy("digest"))
        )
        .where(col("turn") <= max_per_language)
        .orderBy("turn", "label")
        .take(MAX_SAMPLE_TEXTS)
    )
    rank_by_key, remaining_bytes = {}, max_bytes
    for label, digest, size, rank in ranked_rows:
        if size <= remaining_bytes:
            rank_by_key[label, digest], remaining_bytes = rank, remaining_bytes - size
    if not rank_by_key:
        return []
    keys = pa.table(list(map(list, zip(*rank_by_key))), ["label", "digest"])
    keys_df = broadcast(docs.sparkSession.createDataFrame(keys))
    rows = (
        texts.join(keys_df, keys.column_names)
        .dropDuplicates(keys.column_names)
        .collect()
    )
    return sorted(
        (rank_by_key[row.label, row.digest], row.label, row.text) for row in rows
    )


def _split_passages(text: str, rng: np.random.Generator) -> Iterator[str]:
    words, start = text.split(), 0
    while start < len(words):
        length = PASSAGE_WORDS[rng.integers(len(PASSAGE_WORDS))]
        passage = " ".join(words[start : start + length])
        start = start + length
        if any(map(str.isalpha, passage)):
            yield passage


def _hash_subwords(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each subword length, yield the subwords' hash buckets and each text's offsets into them.

    Subwords are n-grams of lowercased letters and marks; a word boundary counts as a character.
    """
    code_points, offsets = to_code_points([f" {text} " for text in texts])
    letters = map_characters(code_points, _normalize_char, np.uint32)
    in_word = letters != SPACE
    hashes = np.zeros(len(letters), np.uint32)
    is_single_word = np.ones(len(letters), bool)
    for length in range(1, MAX_SUBWORD_LENGTH + 1):
        n = max(len(letters) - length + 1, 0)
        hashes = (hashes[:n] ^ (hashes[:n] >> 15) ^ letters[length - 1 :]) * np.uint32(
            HASH_FACTOR
        )
        if length > 2:
            is_subword = is_single_word = is_single_word[:n] & in_word[length - 2 : -1]
        else:
            is_subword = in_word[:n] | in_word[length - 1 :]
        starts = np.flatnonzero(is_subword)
        yield (hashes[starts] >> (32 - HASH_BITS)).astype(np.intp), np.searchsorted(
            starts, offsets
        )


def _normalize_char(char: str) -> int:
    return ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else SPACE


def _build_subword_bags(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct hash buckets and their relative frequencies."""
    by_length = (
        [buckets[a:b] for a, b in pairwise(offsets)]
        for buckets, offsets in _hash_subwords(texts)
    )
    for parts in zip(*by_length):
        buckets, counts = np.unique(np.concatenate(parts), return_counts=True)
        yield buckets, (counts / counts.sum()).astype(np.float32)


def _train_sgd(
    examples: list[tuple[str, int]], n_languages: int, rng: np.random.Generator
) -> np.ndarray:
    """Train the embeddings and linear layer with per-example SGD. Unseen buckets keep zero logits."""
    embeddings = np.zeros((1 << HASH_BITS, EMBEDDING_DIM), np.float32)
    weights = rng.normal(size=(n_languages, EMBEDDING_DIM)).astype(np.float32)
    n_epochs = max(EPOCHS, MIN_STEPS // max(len(examples), 50))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(n_epochs)])
    for step in range(0, len(order), 500):
        passages, labels = zip(*(examples[i] for i in order[step : step + 500]))
        learning_rate = LEARNING_RATE * (1 - step / len(order))
        for (buckets, frequencies), label in zip(
            _build_subword_bags(list(passages)), labels
        ):
            vectors = embeddings[buckets]
            mean_embedding = frequencies @ vectors
            error = _softmax(weights @ mean_embedding)
            sample_weight = (
                (1 - LABEL_NOISE_RATE)
                * error[label]
                / _noisy_label_probability(error[label], n_languages)
            )
            error[label] -= 1
            error *= sample_weight
            embeddings[buckets] = vectors - np.outer(
                frequencies, learning_rate * error @ weights
            )
            # Use a lower rate here: every example updates the layer, but few update each embedding.
            weights -= np.outer(error, learning_rate / 1000 * mean_embedding)
    return weights @ embeddings.T


def _calibrate(model: LanguageModel, examples: list[tuple[str, int]]) -> LanguageModel:
    passages, labels = map(list, zip(*examples))
    mean_logits, counts = model._averages(passages)

    def loss(candidate: LanguageModel) -> float:
        probs = candidate._chances(mean_logits, counts)[np.arange(len(labels)), labels]
        return -np.log(_noisy_label_probability(probs, len(model.languages))).sum()

    grid = product(np.geomspace(0.25, 8, 16), (0, 0.25, 0.5, 0.75, 1))
    return min(
        (replace(model, sharpness=s, evidence_power=p) for s, p in grid), key=loss
    )


def _noisy_label_probability(language_prob: np.ndarray, n_languages: int) -> np.ndarray:
    return (1 - LABEL_NOISE_RATE) * language_prob + LABEL_NOISE_RATE / n_languages


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
