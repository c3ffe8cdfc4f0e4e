"""Tests for the flat word arrays shared by several operators."""

from __future__ import annotations

import random

import pytest

from loadsluice.llm import text_arrays
from loadsluice.llm.text_arrays import TokenizedTexts, build_translation_table


@pytest.mark.parametrize("slice_words", [1, 7, 10_000])
@pytest.mark.parametrize("width", [1, 3])
def test_hashes_are_equal_iff_ngrams_are_equal(monkeypatch, slice_words, width):
    monkeypatch.setattr(text_arrays, "SLICE_WORDS", slice_words)
    rng = random.Random(0)
    fragments = [b"a", b"\0", b"abcdefgh", b" ", b" ", b"\n"]
    texts = [b"".join(rng.choices(fragments, k=n)) for n in range(90)]
    tokenized = TokenizedTexts(texts, build_translation_table())
    normalized_texts = tokenized.phrases(tokenized.bounds[:-1], tokenized.bounds[1:])
    assert normalized_texts == [b" ".join(text.split()) for text in texts]

    starts = tokenized.window_starts(width)
    ngrams = tokenized.phrases(starts, starts + width)
    hashes = tokenized.gram_hashes(width)[starts]
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes)))
        < len(ngrams)
    )


def test_handles_empty_and_whitespace_only_texts():
    tokenized = TokenizedTexts([b"", b" \t"], build_translation_table())
    assert (
        tokenized.counts.tolist(),
        len(tokenized.hashes),
        len(tokenized.gram_hashes(2)),
    ) == ([0, 0], 0, 0)
