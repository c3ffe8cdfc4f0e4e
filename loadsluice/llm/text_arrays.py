"""Vectorized word and character operations on batches of texts, using flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa

from loadsluice.llm.batches import lengths_to_offsets, offsets_to_segment_ids

WHITE_SPACE = b" \t\n\v\f\r"
SPACE = ord(" ")
# Hashing allocates about a dozen temporary arrays, so words are processed in slices.
SLICE_WORDS = 1 << 14

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB


def build_translation_table(
    separators: bytes = WHITE_SPACE, fold_case: bool = False
) -> bytes:
    """Build a byte translation table that maps `separators` to spaces and optionally A-Z to a-z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if fold_case else table


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit `values`."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(MIX_1)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(MIX_2)
    return values ^ (values >> np.uint64(31))


def decoded(texts: pa.Array) -> list[str]:
    """Decode a column of UTF-8 bytes to strings, replacing malformed bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of `texts` and the offsets delimiting each text."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets([len(text) for text in texts])


def map_characters(code_points: np.ndarray, func, dtype) -> np.ndarray:
    """Map each code point's character through `func`, calling it once per distinct character."""
    counts = np.bincount(code_points, minlength=1)
    lookup = np.zeros(len(counts), dtype)
    unique_codes = np.flatnonzero(counts)
    lookup[unique_codes] = [func(chr(code)) for code in unique_codes]
    return lookup[code_points]


class TokenizedTexts:
    """A batch of texts split into words, which are indexed consecutively across the batch.

    `data` holds each word followed by one space, `offsets` holds the byte offsets delimiting the
    words in `data`, and `bounds` holds the word offsets delimiting the texts.
    """

    def __init__(self, texts: Iterable[bytes], rule: bytes):
        texts = list(texts)
        raw = np.frombuffer(b" ".join([*texts, b""]).translate(rule), np.uint8)
        in_word = raw != SPACE
        is_word_end = np.zeros(len(raw), bool)
        np.greater(in_word[:-1], in_word[1:], out=is_word_end[1:])
        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(np.flatnonzero(is_word_end), text_starts)
        normalized = raw[in_word | is_word_end]
        self.offsets = np.r_[0, np.flatnonzero(normalized == SPACE) + 1]
        self.data = normalized.tobytes()

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        """Number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def text_of(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return offsets_to_segment_ids(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, deterministic across tasks."""
        starts = range(0, len(self) + 1, SLICE_WORDS)
        slices = (self.offsets[start : start + SLICE_WORDS + 1] for start in starts)
        return np.concatenate([_hash_words(self.data, offsets) for offsets in slices])

    def gram_hashes(self, width: int) -> np.ndarray:
        """Hash every n-gram of `width` words, including those that cross text boundaries."""
        starts = range(0, len(self) - width + 1, SLICE_WORDS)
        slices = (
            self.hashes[start : start + SLICE_WORDS + width - 1] for start in starts
        )
        return np.concatenate(
            [self.hashes[:0], *(_rolling_hashes(s, width) for s in slices)]
        )

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of `width` words that fits within one text."""
        text_ends = np.repeat(self.bounds[1:], self.counts)
        return np.flatnonzero(np.arange(len(self)) + width <= text_ends)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end indices of all sliding windows of `width` words.

        A text with at least one word but fewer than `width` forms a single window.
        """
        is_short = (self.counts > 0) & (self.counts < width)
        starts = np.sort(
            np.r_[self.window_starts(width), self.bounds[:-1][is_short]], stable=True
        )
        return starts, np.minimum(starts + width, self.bounds[1:][self.text_of[starts]])

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words in each [start, end) range, joined with single spaces."""
        data = self.data
        byte_starts = self.offsets[starts]
        byte_ends = np.maximum(self.offsets[ends] - 1, byte_starts)
        return [
            data[start:end]
            for start, end in zip(byte_starts.tolist(), byte_ends.tolist())
        ]


def _hash_words(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Hash each word by summing its mixed 8-byte blocks, each salted with its offset and length."""
    padded = data[offsets[0] : offsets[-1]] + bytes(8)
    offsets = offsets - offsets[0]
    uint64_view = np.ndarray(offsets[-1] + 1, "<u8", padded, strides=(1,))
    n_blocks = (np.diff(offsets) + 6) >> 3
    bounds = lengths_to_offsets(n_blocks)
    offsets_in_word = (np.arange(bounds[-1]) - np.repeat(bounds[:-1], n_blocks)) << 3
    starts = np.repeat(offsets[:-1], n_blocks) + offsets_in_word
    excess_bytes = np.maximum(starts + 9 - np.repeat(offsets[1:], n_blocks), 0)
    blocks = uint64_view[starts] << (excess_bytes << 3).view(np.uint64)
    salted = blocks + (offsets_in_word + excess_bytes + 1).view(np.uint64) * np.uint64(
        GOLDEN
    )
    return np.diff(np.cumulative_sum(mix64(salted), include_initial=True)[bounds])


def _rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial rolling hash of every `width` consecutive values using prefix sums."""
    powers = np.cumprod(np.full(len(values), GOLDEN, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(values) - width + 1, pow(GOLDEN, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.cumulative_sum(values * powers, include_initial=True)
    return mix64((prefix_sums[width:] - prefix_sums[:-width]) * inverse_powers)
