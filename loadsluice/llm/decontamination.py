"""Detect benchmark contamination in a corpus using a prefix-filtered set join.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency.
A text containing the window must contain all its shingles, so the prefix is just the rarest one.
Only prefixes are joined to the corpus shingles. A candidate text must be long enough to fit the
window on both sides of the matched shingle. The aligned span is then compared to the window word
by word, so hash collisions cannot cause false matches.

The benchmark can be any size, since only bounded-size Bloom filters are broadcast. They filter out
non-matching shingles before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, expr, lit, nvl, struct

from loadsluice.llm.batches import Columns, map_chunks, to_utf8_bytes
from loadsluice.llm.bloom import BloomFilter
from loadsluice.llm.documents import DOC_KEY_TYPE, doc_key, join_results
from loadsluice.llm.text_arrays import TokenizedTexts, build_translation_table
from loadsluice.operators.spread import salted_join
from loadsluice.session import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 4
TRANSLATION_TABLE = build_translation_table(
    bytes(b for b in range(128) if not chr(b).isalnum()), fold_case=True
)

_WINDOW_SHINGLES_SCHEMA = (
    "window binary, size int, width int, offset int, shingle bigint"
)
# Rows with a null shingle only record the document's word count.
_CANDIDATES_SCHEMA = (
    f"key {DOC_KEY_TYPE}, n_words bigint, shingle bigint, pos bigint, context binary"
)

# Collapse consecutive positions in the sorted array `hit` into spans.
_HIT_SPANS_EXPR = """zip_with(
    filter(hit, (pos, i) -> get(hit, i - 1) IS DISTINCT FROM pos - 1),
    filter(hit, (pos, i) -> get(hit, i + 1) IS DISTINCT FROM pos + 1),
    (first, last) -> named_struct('start', first, 'end', last + 1)
)"""


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans` (zero-based word positions) and sorted `item_ids`.

    `items` must have `item_id` and `text`. Words are split on non-alphanumeric ASCII characters,
    with A-Z lowercased. A word is a hit if it falls within a match of `window` consecutive words
    of an item, or of an entire shorter item. Null text has no words in either input. Items with a
    null id match but aren't listed, and duplicate items are listed once. Each row of `docs` is
    evaluated on its own text, regardless of id. Existing columns with these names are overwritten.
    """
    candidates_df, matches_df = _find_window_matches(
        docs, items, id_col, text_col, window
    )
    word_counts_df = (
        candidates_df.where("shingle IS NULL").select("key", "n_words").distinct()
    )
    doc_matches_df = word_counts_df.join(
        matches_df.groupBy("key").agg(
            collect_set(struct("start", "size")).alias("windows"),
            collect_set("item_ids").alias("item_lists"),
        ),
        "key",
        "left",
    )
    hit_positions = (
        "transform(nvl(windows, array()), w -> sequence(w.start, w.start + w.size - 1))"
    )
    results_df = doc_matches_df.selectExpr(
        "key",
        "n_words",
        f"sort_array(array_distinct(flatten({hit_positions}))) AS hit",
        "sort_array(array_distinct(flatten(nvl(item_lists, array())))) AS item_ids",
    ).selectExpr(
        "key",
        "n_words",
        "bigint(size(hit)) AS n_hit",
        f"{_HIT_SPANS_EXPR} AS hit_spans",
        "item_ids",
    )
    return join_results(docs, doc_key(id_col, text_col), results_df)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Drop the rows that `find_contamination` would flag, leaving the rest unchanged."""
    _, matches_df = _find_window_matches(docs, items, id_col, text_col, window)
    contaminated_df = materialize(matches_df.select("key").distinct())
    keyed_df = docs.select(
        doc_key(id_col, text_col).alias("key"), struct("*").alias("row")
    )
    return salted_join(keyed_df, contaminated_df, ["key"], "left_anti").select("row.*")


def _find_window_matches(
    docs: DataFrame, items: DataFrame, id_col: str, text_col: str, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate prefix occurrences and the verified window matches among them."""
    texts_df = docs.select(
        doc_key(id_col, text_col).alias("key"), to_utf8_bytes(text_col).alias("text")
    )
    shingles_df = materialize(
        map_chunks(
            items.select("item_id", to_utf8_bytes("text").alias("text")),
            partial(_generate_window_shingles, window=window),
            f"item_id {items.schema['item_id'].dataType.simpleString()}, {_WINDOW_SHINGLES_SCHEMA}",
        )
    )
    widths = [row.width for row in shingles_df.select("width").distinct().collect()]
    frequency_scanner = _ShingleScanner(
        window, widths, BloomFilter.of(shingles_df, "shingle")
    )
    frequencies_df = (
        map_chunks(
            texts_df.select("text"),
            frequency_scanner.counts,
            "shingle bigint, frequency bigint",
        )
        .groupBy("shingle")
        .agg(F.sum("frequency").alias("frequency"))
    )
    sort_key = struct(nvl("frequency", lit(0)).alias("frequency"), "shingle", "offset")
    prefixes_df = materialize(
        salted_join(shingles_df, frequencies_df, ["shingle"], "left")
        .groupBy("window", "size")
        .agg(
            F.min(sort_key).alias("rarest"),
            expr("sort_array(collect_set(item_id)) AS item_ids"),
        )
        .where("rarest.frequency > 0")
        .select("window", "size", "item_ids", "rarest.shingle", "rarest.offset")
    )
    prefix_scanner = _ShingleScanner(
        window, widths, BloomFilter.of(prefixes_df, "shingle")
    )
    candidates_df = materialize(
        map_chunks(texts_df, prefix_scanner.sightings, _CANDIDATES_SCHEMA)
    )
    candidate_span = f"slice(split(string(context), ' '), least(pos, {window - 1}) - offset + 1, size)"
    in_bounds = "size <= n_words AND start BETWEEN 0 AND n_words - size"
    matches_df = (
        salted_join(
            candidates_df.where("shingle IS NOT NULL"), prefixes_df, ["shingle"]
        )
        .withColumn("start", expr("pos - offset"))
        .where(
            f"if({in_bounds}, array_join({candidate_span}, ' ') = string(window), false)"
        )
        .select("key", "start", "size", "item_ids")
    )
    return candidates_df, matches_df


def _generate_window_shingles(items: pa.RecordBatch, window: int) -> Iterator[Columns]:
    """Yield each window's shingles. A window shorter than `SHINGLE_WORDS` is a single shingle."""
    words = TokenizedTexts(items["text"].to_pylist(), TRANSLATION_TABLE)
    starts, ends = words.windows(window)
    for size in np.unique(ends - starts).tolist():
        window_starts, width = starts[ends - starts == size], min(size, SHINGLE_WORDS)
        item_ids = items["item_id"].take(words.text_of[window_starts])
        phrases = words.phrases(window_starts, window_starts + size)
        hashes = words.gram_hashes(width)
        for offset in range(size - width + 1):
            constant_cols = (
                np.full(len(window_starts), value) for value in (size, width, offset)
            )
            yield item_ids, phrases, *constant_cols, hashes[
                window_starts + offset
            ].view(np.int64)


@dataclass(frozen=True)
class _ShingleScanner:
    """Scans the corpus for shingles of the given `widths` that pass a Bloom filter."""

    window: int
    widths: list[int]
    wanted: BloomFilter

    def counts(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        words = TokenizedTexts(batch["text"].to_pylist(), TRANSLATION_TABLE)
        for _, _, shingles in self._passing(words):
            yield np.unique(shingles, return_counts=True)

    def sightings(self, batch: pa.RecordBatch) -> Iterator[Columns]:
        """Yield word counts, then candidate shingles with enough context to verify a window."""
        words = TokenizedTexts(batch["text"].to_pylist(), TRANSLATION_TABLE)
        yield batch["key"], words.counts, *[pa.nulls(len(batch))] * 3
        for starts, doc_indices, shingles in self._passing(words):
            doc_starts = words.bounds[doc_indices]
            doc_ends = words.bounds[doc_indices + 1]
            context = words.phrases(
                np.maximum(starts - self.window + 1, doc_starts),
                np.minimum(starts + self.window, doc_ends),
            )
            yield batch["key"].take(
                doc_indices
            ), doc_ends - doc_starts, shingles, starts - doc_starts, context

    def _passing(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for width in self.widths:
            hashes = words.gram_hashes(width).view(np.int64)
            starts = self.wanted.passing(hashes)
            doc_indices = np.searchsorted(words.bounds, starts, side="right") - 1
            in_bounds = starts + width <= words.bounds[doc_indices + 1]
            yield starts[in_bounds], doc_indices[in_bounds], hashes[starts[in_bounds]]
