"""Detect and redact credentials using regex patterns and entropy.

Three regex patterns produce the base findings. In addition, each long run of one character class is
a candidate. A sliding window tracks its Shannon entropy incrementally from the two counts that
change at each step, and spans of windows that reach the class's threshold are also reported. An
allow-list suppresses harmless candidates, but never a base finding. No shuffle is required.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from loadsluice.llm.batches import Columns, to_utf8_bytes, with_computed_columns
from loadsluice.llm.text_arrays import decoded

PLACEHOLDER = "[SECRET]"


@dataclass(frozen=True)
class SecretPattern:
    """A regex for a known secret format. The secret is its last group, or else the whole match."""

    kind: str
    pattern: str
    min_length: int


@dataclass(frozen=True)
class CharacterClass:
    """A key alphabet, with the window size and entropy threshold (in bits) used to flag secrets."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


@dataclass(frozen=True)
class AllowList:
    """Patterns that suppress a candidate by matching all of it, part of it or the preceding text."""

    whole: Sequence[str] = ()
    part: Sequence[str] = ()
    before: Sequence[str] = ()

    def clears(self, text: str, start: int, end: int) -> bool:
        candidate = text[start:end]
        preceding_text = text[max(start - 64, 0) : start]
        return (
            any(re.fullmatch(pattern, candidate) for pattern in self.whole)
            or any(re.search(pattern, candidate) for pattern in self.part)
            or any(
                re.search(rf"(?:{pattern})\Z", preceding_text)
                for pattern in self.before
            )
        )


BASE_SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]+", 16),
    SecretPattern("hex", r"[0-9a-f]{32,}", 32),
)
# Each threshold is about two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", 24, 3.1),
    CharacterClass("entropy_base32", "A-Z2-7", 20, 3.45),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 20, 3.75),
    CharacterClass("entropy_base36", "a-z0-9", 20, 3.5),
    CharacterClass("entropy_base36", "A-Z0-9", 20, 3.5),
)
_WORD = r"(?>[a-z]*+(?:[A-Z][a-z]{2,}+)++|[a-z]++|[A-Z]++|)"
DEFAULT_ALLOW_LIST = AllowList(
    whole=(
        # Words, camelCase identifiers, and paths or slugs that combine them with numbers.
        rf"(?:{_WORD}[0-9]*+(?:[-_/+]++|\Z))++",
        # UUIDs and Subresource Integrity (SRI) hashes.
        r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
        r"sha(?:256|384|512)-.+",
    ),
    part=(r"(?i)example|placeholder|changeme|abcdefghij|0123456789",),
    before=(r"data:image/[\w.+-]+;base64,",),
)


def scan_secrets(
    docs: DataFrame,
    text_col: str = "text",
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allowed: AllowList = DEFAULT_ALLOW_LIST,
) -> DataFrame:
    """Add `secrets` (kind, start, end) and `redacted_text`, with a placeholder for each secret.

    Spans use end-exclusive code point offsets and are sorted by start, with ties broken by the
    order of the kinds above. An assignment's span includes its key, but only the value is redacted.
    High-entropy spans covered by earlier findings are skipped. Null or empty text has no secrets
    and is left unchanged. Malformed UTF-8 is decoded as U+FFFD. Existing columns with either output
    name are replaced.
    """

    def scan_batch(batch: pa.Array) -> Columns:
        texts = decoded(batch.fill_null(b""))
        batch_findings = [_find_secrets(text, char_classes, allowed) for text in texts]
        spans = [
            [(kind, start, end) for start, _, end, kind in findings]
            for findings in batch_findings
        ]
        is_null = batch.is_null().to_numpy(zero_copy_only=False)
        return spans, pa.array(
            list(map(_redact, texts, batch_findings)), pa.string(), mask=is_null
        )

    schema = "secrets array<struct<kind: string, start: bigint, end: bigint>>, redacted_text string"
    return with_computed_columns(
        docs, to_utf8_bytes(text_col, keep_null=True), scan_batch, schema
    )


def window_entropies(run: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits, of each sliding window of `window` characters in `run`."""
    terms = [n and n * math.log2(n) / window for n in range(window + 1)]
    counts = Counter(run[:window])
    entropy = math.log2(window) - sum(terms[n] for n in counts.values())
    yield entropy
    for outgoing, incoming in zip(run, run[window:]):
        counts[outgoing] = n = counts[outgoing] - 1
        entropy += terms[n + 1] - terms[n]
        counts[incoming] = n = counts[incoming] + 1
        entropy += terms[n - 1] - terms[n]
        yield entropy


def _find_secrets(
    text: str, char_classes: Sequence[CharacterClass], allowed: AllowList
) -> list[tuple[int, int, int, str]]:
    """Return findings as (match start, secret start, end, kind) tuples, sorted by match start."""
    findings = [
        (match.start(), secret_start, match.end(), rule.kind)
        for rule in BASE_SECRET_PATTERNS
        for match in re.finditer(rule.pattern, text)
        if match.end() - (secret_start := match.start(match.re.groups))
        >= rule.min_length
    ]
    is_covered = bytearray(len(text))
    for start, _, end, _ in findings:
        is_covered[start:end] = b"\1" * (end - start)
    for kind, start, end in _find_entropy_secrets(text, char_classes, allowed):
        if not all(is_covered[start:end]):
            is_covered[start:end] = b"\1" * (end - start)
            findings.append((start, start, end, kind))
    return sorted(findings, key=lambda finding: finding[0])


def _find_entropy_secrets(
    text: str, char_classes: Sequence[CharacterClass], allowed: AllowList
) -> Iterator[tuple[str, int, int]]:
    min_window = min(
        (char_class.window for char_class in char_classes), default=len(text) + 1
    )
    # Prefilter for long tokens in one pass to avoid scanning the full text for each class.
    for token in re.finditer(rf"[!-~]{{{min_window},}}", text):
        for char_class in char_classes:
            run_pattern = re.compile(
                rf"[{char_class.alphabet}]{{{char_class.window},}}"
            )
            for run in run_pattern.finditer(text, *token.span()):
                if not allowed.clears(text, *run.span()):
                    for start, end in _find_high_entropy_spans(run[0], char_class):
                        yield char_class.kind, run.start() + start, run.start() + end


def _find_high_entropy_spans(run: str, char_class: CharacterClass) -> list[list[int]]:
    """Merge high-entropy windows into spans, including gaps and run ends shorter than a window."""
    window, spans = char_class.window, []
    for start, entropy in enumerate(window_entropies(run, window)):
        if entropy >= char_class.min_bits:
            if not spans or start - spans[-1][1] >= window:
                spans.append([start if start >= window else 0, 0])
            spans[-1][1] = (
                start + window if start + 2 * window <= len(run) else len(run)
            )
    return spans


def _redact(text: str, findings: list[tuple[int, int, int, str]]) -> str:
    parts, cursor = [], 0
    for start, end in sorted((start, end) for _, start, end, _ in findings):
        if start >= cursor:
            parts += [text[cursor:start], PLACEHOLDER]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
