"""SimHash near-duplicate detection using the pigeonring filter (Qin and Xiao, 2018).

The fingerprint bits are split into a ring of m segments. If two fingerprints differ in at most d
bits, there is a starting segment from which every chain of l consecutive segments has at most
l * d / m differing bits. With m = 2d + 1, the first two segments of that chain match exactly and
serve as the bucket key. Within a bucket, the longer chains prune candidate pairs before the full
Hamming distance check.

Fingerprints are deduplicated before the search. Buckets too large for one task are split
recursively, using the bits that vary within the bucket as the new ring, so no match is lost. Tasks
emit a spanning star for each component instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, nvl, struct

from loadsluice.llm.batches import (
    Columns,
    map_chunks,
    map_groups,
    to_utf8_bytes,
    with_computed_columns,
)
from loadsluice.llm.documents import doc_key
from loadsluice.llm.forests import build_star_edges
from loadsluice.llm.text_arrays import (
    SLICE_WORDS,
    TokenizedTexts,
    mix64,
    build_translation_table,
)
from loadsluice.operators.components import connected_components
from loadsluice.operators.spread import salted_join
from loadsluice.session import materialize, union

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
MAX_BUCKET = 1024
TRANSLATION_TABLE = build_translation_table(fold_case=True)


def with_fingerprints(
    docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a `fingerprint` column with the 64-bit SimHash of each text.

    A bit is set if it is set in more than half of the shingle hashes, so ties give 0. Repeated
    shingles count once per occurrence. Words are split on ASCII whitespace and A-Z is lowercased.
    A text shorter than `shingle_words` is a single shingle; a null or blank text hashes to 0.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_computed_columns(
        docs, to_utf8_bytes(text_col), compute, "fingerprint bigint"
    )


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the id, `fingerprint` and `component_id` of each input row.

    `component_id` is the smallest id in the row's connected component of near-duplicates. It is
    null only if every id in the component is null. Texts without words have fingerprint 0 and are
    matched like any other. Duplicate rows are preserved. Other columns of `docs` are ignored.
    """
    texts = docs.select(col(id_col).alias("member"), col(text_col).alias("text"))
    fingerprints = materialize(
        with_fingerprints(texts, "text", shingle_words).drop("text")
    )
    return salted_join(
        fingerprints, _find_representatives(fingerprints, max_distance), ["fingerprint"]
    ).select(
        col("member").alias(id_col), "fingerprint", col("leader").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, with all its columns.

    Null ids sort last, ties are broken by text hash, and duplicate rows are kept once. `docs` is
    scanned twice.
    """
    key = doc_key(id_col, text_col).alias("member")
    texts = docs.select(key, col(text_col).alias("text"))
    fingerprints = with_fingerprints(texts, "text", shingle_words)
    representatives = (
        _find_representatives(fingerprints, max_distance).select("leader.*").distinct()
    )
    # Flatten the key so that the deduplication and the join share a single shuffle of the texts.
    keyed_docs = docs.select(key, struct("*").alias("row")).select("member.*", "row")
    deduplicated = keyed_docs.dropDuplicates(representatives.columns)
    return deduplicated.join(
        representatives, representatives.columns, "left_semi"
    ).select("row.*")


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all pairs within `max_distance`.

    `fingerprints` must have a unique, non-null `fingerprint` column.
    """
    ring_filter = _PigeonringFilter(max_distance)
    pending = fingerprints.selectExpr("fingerprint", "0L AS bucket", "-1L AS varying")
    edge_dfs = []
    while True:
        bucketed = materialize(
            map_chunks(pending, ring_filter.place, _PigeonringFilter.PLACED)
        )
        # A bucket with fewer varying bits than segments can't be split, but its size is bounded.
        oversized_buckets = materialize(
            bucketed.groupBy("bucket")
            .agg(
                expr("count(*) AS size"),
                expr("bit_or(fingerprint) ^ bit_and(fingerprint) AS varying"),
            )
            .where(
                f"size > {max_bucket} AND bit_count(varying) >= {ring_filter.n_segments}"
            )
        )
        is_last_pass = oversized_buckets.isEmpty()
        if not is_last_pass:
            with_sizes = materialize(
                salted_join(bucketed, oversized_buckets, ["bucket"], "left")
            )
            pending = with_sizes.where("size IS NOT NULL").select(
                "fingerprint", "bucket", "varying"
            )
            bucketed = with_sizes.where("size IS NULL").select(bucketed.columns)
        edge_dfs.append(
            map_groups(bucketed, "bucket", ring_filter.link, "a bigint, b bigint")
        )
        if is_last_pass:
            return union(edge_dfs)


def _find_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each fingerprint to `leader`, the smallest `member` of its connected component."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("member").alias("first"))
    )
    roots = connected_components(find_hamming_edges(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    with_roots = materialize(
        distinct.join(roots, "fingerprint", "left").withColumn(
            "root", nvl("root", "fingerprint")
        )
    )
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("leader"))
    return salted_join(with_roots, representatives, ["root"]).select(
        "fingerprint", "leader"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    words = TokenizedTexts(texts.to_pylist(), TRANSLATION_TABLE)
    starts, ends = words.windows(shingle_words)
    batches = (
        slice(offset, offset + SLICE_WORDS)
        for offset in range(0, len(starts), SLICE_WORDS)
    )
    shingles = chain.from_iterable(
        words.phrases(starts[batch], ends[batch]) for batch in batches
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    hash_bytes = np.fromiter(hashes, "<u8", len(starts)).view(np.uint8).reshape(-1, 8)
    text_idx = words.text_of[starts]
    n_texts = len(texts)
    # Building a histogram for each of the eight bytes is cheaper than counting 64 bits separately.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    )
    histograms = (
        np.bincount(text_idx * 256 + byte, minlength=n_texts * 256)
        for byte in hash_bytes.T
    )
    bit_counts = np.hstack(
        [histogram.reshape(n_texts, 256) @ byte_to_bits for histogram in histograms]
    )
    is_set = 2 * bit_counts > np.bincount(text_idx, minlength=n_texts)[:, None]
    return (np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel(),)


@dataclass(frozen=True)
class _PigeonringFilter:
    """Pigeonring filter for a given Hamming distance threshold.

    A chain is identified by its ring's bit mask and its starting segment.
    """

    PLACED = "fingerprint bigint, bucket bigint, ring bigint, start int"

    max_distance: int

    @property
    def n_segments(self) -> int:
        return 2 * self.max_distance + 1

    @property
    def budgets(self) -> np.ndarray:
        """Maximum number of differing bits allowed in chains of 1, 2, ... segments."""
        return np.arange(1, self.n_segments + 1) * self.max_distance // self.n_segments

    def place(self, rows: pa.RecordBatch) -> Iterator[Columns]:
        """Assign each fingerprint one bucket per starting segment, keyed on the exact-match bits."""
        fingerprints = rows["fingerprint"].to_numpy()
        rings = rows["varying"].to_numpy()
        parent_buckets = rows["bucket"].to_numpy().view(np.uint64)
        n_exact_segments = np.count_nonzero(self.budgets == 0)
        for start in range(self.n_segments):
            starts = np.full(len(rows), start)
            key_bits = (
                fingerprints.view(np.uint64)
                & self._chains(rings, starts)[n_exact_segments - 1]
            )
            buckets = mix64(mix64(parent_buckets + np.uint64(start + 1)) ^ key_bits)
            yield fingerprints, buckets.view(np.int64), rings, starts

    def link(self, rows: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        """Compare all fingerprint pairs within each bucket and yield star edges for the matches."""
        fingerprints = rows["fingerprint"].to_numpy()
        chain_masks = self._chains(rows["ring"].to_numpy(), rows["start"].to_numpy())
        checks = [
            (mask, threshold)
            for mask, threshold in zip(chain_masks[:-1], self.budgets)
            if threshold
        ]
        bucket_ends = np.repeat(bounds[1:], np.diff(bounds))
        active_idx = np.arange(len(rows))
        sources = []
        targets = []
        for offset in range(1, np.diff(bounds).max()):
            left_idx = active_idx = active_idx[
                active_idx + offset < bucket_ends[active_idx]
            ]
            diff_bits = (fingerprints[left_idx] ^ fingerprints[left_idx + offset]).view(
                np.uint64
            )
            for mask, threshold in checks:
                is_candidate = np.bitwise_count(diff_bits & mask[left_idx]) <= threshold
                left_idx = left_idx[is_candidate]
                diff_bits = diff_bits[is_candidate]
            left_idx = left_idx[np.bitwise_count(diff_bits) <= self.max_distance]
            sources.append(fingerprints[left_idx])
            targets.append(fingerprints[left_idx + offset])
        if sources:
            yield build_star_edges(np.concatenate(sources), np.concatenate(targets))

    def _chains(self, rings: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the bit masks for chains of 1, 2, ... segments, with one column per input row."""
        unique_rings, inverse = np.unique(rings.view(np.uint64), return_inverse=True)
        bits = unique_rings[:, None] & (np.uint64(1) << np.arange(64, dtype=np.uint64))
        n_bits = np.maximum(np.bitwise_count(unique_rings), 1)[:, None]
        segment_ids = (np.cumsum(bits > 0, axis=1) - 1) * self.n_segments // n_bits
        steps = np.arange(self.n_segments)
        segment_masks = np.stack(
            [bits.sum(axis=1, where=segment_ids == step) for step in steps]
        )
        rotated_masks = segment_masks[
            (starts + steps[:, None]) % self.n_segments, inverse
        ]
        return np.bitwise_or.accumulate(rotated_masks)
