"""Exact substring deduplication using super-k-mer partitioning, as in k-mer counting.

A window's minimiser is the smallest hash of its short word n-grams. Identical windows have the same
minimiser, and adjacent windows usually do too. Each run of windows sharing a minimiser (a
super-k-mer) is shuffled to that minimiser's bucket as a single string. The shuffle is about three
times the input size, whereas shuffling individual windows would multiply it by the window length.
A shared Zstandard dictionary halves that, even when compressing a single string. Within a bucket,
windows are sorted and compared by content, and every occurrence after the first is a duplicate.

Skew is handled in two ways. Super-k-mers are deduplicated within each chunk of documents before
the shuffle. Bucket sizes are also measured up front, and the windows of a skewed bucket (caused by
a very common phrase, for example) are partitioned individually by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, octet_length, struct, substring

from loadsluice.llm.batches import (
    Columns,
    lengths_to_offsets,
    iter_chunks,
    to_list_array,
    map_chunks,
    map_partitions,
    find_run_offsets,
    sum_segments,
    temp_column_name,
    to_utf8_bytes,
    with_computed_columns,
)
from loadsluice.llm.documents import doc_key, join_results
from loadsluice.llm.text_arrays import TokenizedTexts, mix64, build_translation_table
from loadsluice.session import materialize, default_task_count

WINDOW_WORDS = 20
MINIMISER_WORDS = 4
BUCKET_TEXT_BYTES = 2 << 20
PACK_CHUNK_BYTES = 4 << 20
BUCKETS_PER_TASK = 32
SKEW_FACTOR = 2
DICTIONARY_BYTES = 1 << 17
DICTIONARY_SAMPLES = 2000
TRANSLATION_TABLE = build_translation_table()

# `parcel` holds compressed super-k-mers for a bucket. Rows where it is null are duplicate spans
# found before the shuffle.
_REPEATS_SCHEMA = "id bigint, digest bigint, start bigint, end bigint"
_SHUFFLE_SCHEMA = f"bucket bigint, parcel binary, places binary, {_REPEATS_SCHEMA}"
_LOCATION_DTYPE = np.dtype([("digest", "<i8"), ("start", "<u4"), ("id", "<i8")])
_RESULT_SCHEMA = """n_words bigint, n_removed bigint, kept_text binary,
    removed_spans array<struct<start: bigint, end: bigint>>"""


def deduplicate_substrings(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    bucket_bytes: int = BUCKET_TEXT_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_removed`, `removed_spans` (zero-based word indices) and `kept_text`.

    A word is removed if it is part of `window` consecutive words that also occur earlier, either in
    a document with a smaller id or in the same text. Windows are matched against the original
    input. Words are split on ASCII whitespace, and the remaining ones are joined with single
    spaces. Nothing is removed from null texts or texts shorter than `window`.

    Null ids sort last, and different texts with the same id are ordered by hash. Duplicate rows
    count as one document, so they are not deduplicated against each other. Existing columns with
    the output names are overwritten. `docs` is scanned several times, so it should be a stored
    table. `bucket_bytes` is the approximate amount of text whose windows are sorted together.
    """
    key = doc_key(id_col, text_col)
    texts = docs.select(key.alias("key"), to_utf8_bytes(text_col).alias("text")).select(
        "key.*", "text"
    )
    spans_col = temp_column_name()
    spans = materialize(
        _find_duplicate_spans(texts, window, bucket_bytes)
        .groupBy(struct("id", "digest").alias("key"))
        .agg(collect_set(struct("start", "end")).alias(spans_col))
    )
    text_and_spans = struct(to_utf8_bytes(text_col), spans_col)
    result = with_computed_columns(
        join_results(docs, key, spans), text_and_spans, _remove_spans, _RESULT_SCHEMA
    )
    return result.drop(spans_col).withColumn(
        "kept_text", col("kept_text").cast("string")
    )


def _find_duplicate_spans(
    texts: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    """Return word spans covering exactly the windows that also occur earlier. Spans may overlap."""
    n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    min_tasks = default_task_count(texts.sparkSession)
    n_buckets = max(n_bytes // bucket_bytes, 4 * min_tasks)
    partitioner = _WindowPartitioner(
        window,
        n_buckets,
        _build_compression_dictionary(texts),
        overloaded=np.zeros(0, np.int64),
    )
    bucket_sizes = materialize(
        map_chunks(
            texts.select("text"), partitioner.loads, "bucket bigint, load double"
        )
        .groupBy("bucket")
        .agg(F.sum("load").alias("load"))
    )
    skew_threshold = (
        SKEW_FACTOR * (bucket_sizes.agg(F.sum("load")).first()[0] or 0) / n_buckets
    )
    # At most 1 in SKEW_FACTOR buckets can exceed the threshold; in practice only a few are collected.
    skewed_buckets = (
        bucket_sizes.where(col("load") > skew_threshold).toArrow()["bucket"].to_numpy()
    )
    partitioner = replace(partitioner, overloaded=skewed_buckets)
    shuffled = (
        map_chunks(texts, partitioner.pack, _SHUFFLE_SCHEMA, PACK_CHUNK_BYTES)
        .repartition(max(n_buckets // BUCKETS_PER_TASK, min_tasks), "bucket")
        .sortWithinPartitions("bucket")
    )
    finder = _DuplicateFinder(
        window, partitioner.dictionary, slab_bytes=8 * bucket_bytes
    )
    return map_partitions(shuffled, finder.repeats, _REPEATS_SCHEMA)


def _build_compression_dictionary(texts: DataFrame) -> bytes:
    """Train a Zstandard dictionary on sample texts. It affects shuffle size but never results."""
    samples = texts.select(substring("text", 1, 2000)).take(DICTIONARY_SAMPLES)
    try:
        snippets = [bytes(snippet) for (snippet,) in samples]
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, snippets, k=200, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough text to train a dictionary.
        return b""


@dataclass(frozen=True)
class _SuperKmers:
    """Super-k-mers and their locations. The rows of `places` are id, text hash and word offset."""

    strings: list[bytes]
    places: np.ndarray

    def take(self, indices: np.ndarray) -> _SuperKmers:
        return _SuperKmers(
            [self.strings[i] for i in indices.tolist()], self.places[:, indices]
        )

    def packed(
        self, bounds: np.ndarray, dictionary: bytes
    ) -> tuple[list[bytes], list[bytes]]:
        """Return the compressed strings and serialized locations for each range in `bounds`."""
        codec = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(dictionary)
        )
        records = np.rec.fromarrays(
            self.places[[1, 2, 0]], dtype=_LOCATION_DTYPE
        ).tobytes()
        ranges = list(pairwise(bounds.tolist()))
        record_size = _LOCATION_DTYPE.itemsize
        payloads = [
            codec.compress(b"\n".join(self.strings[start:end])) for start, end in ranges
        ]
        return payloads, [
            records[start * record_size : end * record_size] for start, end in ranges
        ]

    def extended(self, texts: list[bytes], locations: list[bytes]) -> _SuperKmers:
        """Return a copy with the super-k-mers from decompressed payloads appended."""
        records = np.frombuffer(b"".join(locations), _LOCATION_DTYPE)
        new_locations = np.stack([records["id"], records["digest"], records["start"]])
        return _SuperKmers(
            self.strings + b"\n".join(texts).split(b"\n"),
            np.hstack([self.places, new_locations]),
        )


@dataclass(frozen=True)
class _WindowPartitioner:
    """Assigns each window to a bucket based only on its content."""

    window: int
    n_buckets: int
    dictionary: bytes
    overloaded: np.ndarray

    def loads(self, rows: pa.RecordBatch) -> Iterator[Columns]:
        """Yield the number of uncompressed bytes this batch would send to each bucket."""
        words = TokenizedTexts(rows["text"].to_pylist(), TRANSLATION_TABLE)
        starts, ends, buckets = self._super_kmers(words)
        unique_buckets, inverse = np.unique(buckets, return_inverse=True)
        yield unique_buckets, np.bincount(
            inverse, words.offsets[ends] - words.offsets[starts]
        )

    def pack(self, rows: pa.RecordBatch) -> Iterator[Columns]:
        """Yield the duplicate spans found within this batch, then one payload per bucket."""
        words = TokenizedTexts(rows["text"].to_pylist(), TRANSLATION_TABLE)
        starts, ends, buckets = self._super_kmers(words)
        text_idx = np.searchsorted(words.bounds, starts, side="right") - 1
        ids = rows["id"].to_numpy()[text_idx]
        digests = rows["digest"].to_numpy()[text_idx]
        locations = np.stack([ids, digests, starts - words.bounds[text_idx]])
        kmers = _SuperKmers(words.phrases(starts, ends), locations)
        first_idx, duplicate_idx = _split_first_and_duplicates(kmers.strings, locations)

        spans = _merge_spans(
            locations[:, duplicate_idx], (ends - starts)[duplicate_idx]
        )
        yield (spans[0] ^ spans[1]) % self.n_buckets, *[
            pa.nulls(len(spans[0]))
        ] * 2, *spans

        first_idx = first_idx[np.argsort(buckets[first_idx], stable=True)]
        bounds = find_run_offsets(buckets[first_idx])
        packed_columns = kmers.take(first_idx).packed(bounds, self.dictionary)
        yield buckets[first_idx[bounds[:-1]]], *packed_columns, *[
            pa.nulls(len(bounds) - 1)
        ] * len(spans)

    def _super_kmers(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, end and bucket of each run of windows that share a minimiser."""
        width = min(MINIMISER_WORDS, self.window)
        starts = words.window_starts(self.window)
        keys = _sliding_minimum(words.gram_hashes(width), self.window - width + 1)[
            starts
        ]
        if len(self.overloaded):
            skewed_idx = np.flatnonzero(np.isin(self._bucket_of(keys), self.overloaded))
            keys[skewed_idx] = words.gram_hashes(self.window)[starts[skewed_idx]]
        bounds = np.union1d(
            find_run_offsets(keys), np.searchsorted(starts, words.bounds)
        )
        first, last = bounds[:-1], bounds[1:] - 1
        return starts[first], starts[last] + self.window, self._bucket_of(keys[first])

    def _bucket_of(self, keys: np.ndarray) -> np.ndarray:
        return (mix64(keys) % np.uint64(self.n_buckets)).view(np.int64)


@dataclass(frozen=True)
class _DuplicateFinder:
    """Finds duplicate spans in the buckets of one partition."""

    window: int
    dictionary: bytes
    slab_bytes: int

    def repeats(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        codec = zstandard.ZstdDecompressor(
            dict_data=zstandard.ZstdCompressionDict(self.dictionary)
        )
        map_side_spans: list[Columns] = []

        def iter_payloads() -> Iterator[tuple[int, bytes, bytes]]:
            for rows in iter_chunks(batches):
                map_side_spans.append(rows.filter(rows["parcel"].is_null()).columns[3:])
                columns = rows.filter(rows["parcel"].is_valid()).columns[:3]
                buckets, compressed, locations = (
                    column.to_pylist() for column in columns
                )
                yield from zip(buckets, map(codec.decompress, compressed), locations)

        for _, bucket_payloads in groupby(iter_payloads(), key=itemgetter(0)):
            yield from self._in_bucket(bucket_payloads)
            while map_side_spans:
                yield map_side_spans.pop()
        yield from map_side_spans

    def _in_bucket(
        self, payloads: Iterator[tuple[int, bytes, bytes]]
    ) -> Iterator[Columns]:
        """Yield the duplicate spans in one bucket.

        Duplicates from many chunks can inflate a bucket, so it is processed in batches of about
        `slab_bytes` to bound memory use.
        """
        retained = _SuperKmers([], np.zeros((3, 0), np.int64))
        texts = []
        locations = []
        n_bytes = 0
        for _, text, location_bytes in payloads:
            if n_bytes > self.slab_bytes:
                spans, retained = self._sift(retained.extended(texts, locations))
                texts, locations, n_bytes = [], [], 0
                yield spans
            texts.append(text)
            locations.append(location_bytes)
            n_bytes += len(text)
        yield self._sift(retained.extended(texts, locations))[0]

    def _sift(self, kmers: _SuperKmers) -> tuple[Columns, _SuperKmers]:
        """Return the duplicate spans and the super-k-mers containing a window's first occurrence."""
        words = TokenizedTexts(kmers.strings, TRANSLATION_TABLE)
        starts = words.window_starts(self.window)
        hashes = words.gram_hashes(self.window)[starts]
        # A window with a unique hash is unique. Compare the rest by content to rule out collisions.
        order = np.argsort(hashes)
        counts = np.diff(find_run_offsets(hashes[order]))
        candidates = starts[np.sort(order[np.repeat(counts > 1, counts)])]
        kmer_idx = np.searchsorted(words.bounds, candidates, side="right") - 1
        locations = kmers.places[:, kmer_idx]
        locations[2] += candidates - words.bounds[kmer_idx]
        first_idx, duplicate_idx = _split_first_and_duplicates(
            words.phrases(candidates, candidates + self.window), locations
        )
        n_duplicates = np.bincount(
            np.delete(kmer_idx, first_idx), minlength=len(kmers.strings)
        )
        retained = kmers.take(
            np.flatnonzero(n_duplicates <= words.counts - self.window)
        )
        return _merge_spans(locations[:, duplicate_idx], self.window), retained


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _split_first_and_duplicates(
    strings: list[bytes], locations: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of one first occurrence per distinct string, and of all at later locations."""
    codes = pa.array(strings, pa.large_binary()).dictionary_encode().indices.to_numpy()
    order = np.lexsort((*locations[::-1], codes))
    first_idx = order[find_run_offsets(codes[order])[:-1]]
    return np.sort(first_idx), np.flatnonzero(
        (locations != locations[:, first_idx[codes]]).any(axis=0)
    )


def _merge_spans(locations: np.ndarray, lengths: np.ndarray | int) -> Columns:
    """Build spans of `lengths` words at `locations`, merging consecutive ones that overlap or touch."""
    ids, digests, starts = locations
    ends = starts + lengths
    extends_previous = (np.diff(locations[:2]) == 0).all(axis=0) & (
        starts[1:] <= ends[:-1]
    )
    extends_previous &= (np.diff(starts) >= 0) & (np.diff(ends) >= 0)
    bounds = find_run_offsets(np.cumsum(np.r_[True, ~extends_previous][: len(ids)]))
    first, last = bounds[:-1], bounds[1:] - 1
    return ids[first], digests[first], starts[first], ends[last]


def _remove_spans(rows: pa.StructArray) -> Columns:
    texts, spans = rows.flatten()
    words = TokenizedTexts(texts.to_pylist(), TRANSLATION_TABLE)
    first_word = np.repeat(words.bounds[:-1], spans.value_lengths().fill_null(0))
    start_counts, end_counts = (
        np.bincount(first_word + endpoints.to_numpy(), minlength=len(words) + 1)
        for endpoints in spans.flatten().flatten()
    )
    is_removed = np.cumsum(start_counts - end_counts)[:-1] > 0

    word_sizes = np.diff(words.offsets)
    kept_bytes = np.frombuffer(words.data, np.uint8)[
        np.repeat(~is_removed, word_sizes)
    ].tobytes()
    kept_bounds = lengths_to_offsets(word_sizes * ~is_removed)[words.bounds].tolist()
    kept_texts = [kept_bytes[start:end][:-1] for start, end in pairwise(kept_bounds)]

    runs = np.union1d(find_run_offsets(is_removed), words.bounds)
    starts = runs[:-1][is_removed[runs[:-1]]]
    ends = runs[1:][is_removed[runs[:-1]]]
    text_starts = words.bounds[words.text_of[starts]]
    merged = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    merged = to_list_array(merged, np.searchsorted(starts, words.bounds))
    return (
        words.counts,
        sum_segments(is_removed, words.bounds).astype(np.int64),
        kept_texts,
        merged,
    )
