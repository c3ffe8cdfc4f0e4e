"""Wrapper induction: union-free regular expressions over HTML tokens (Crescenzi et al., VLDB 2001).

Each page is parsed into a wrapper that matches only that page. Aligning two wrappers produces one
that matches both: mismatched text becomes a data slot, and mismatched tags become a repeated group
if some unit occurs twice in a row, or optional terms otherwise. Alignment both takes and returns
wrappers, so a site's pages can be merged in any grouping.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

from xxhash import xxh64_intdigest

from loadsluice.llm.html_tokens import CLOSE, FURNITURE, MAIN, OPEN, PLAIN, TEXT, tokens

GROUP = "group"
MAX_REPEAT_UNIT_LENGTH = 3
# Number of distinct articles in which a text must appear unchanged to count as template text.
MIN_SUPPORT = 2
# A site whose wrapper exceeds this size gets one wrapper per layout. Terms are never dropped.
MAX_TERMS = 2000
# When these tags have no class, their first child's tag distinguishes them from their siblings.
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)


class Term(NamedTuple):
    """A wrapper node: an element, text or group. Terms with the same `label` can be aligned."""

    label: str
    tag: str
    role: str = PLAIN
    children: Sequence[Term] = ()
    optional: bool = False
    repeated: bool = False
    # Totals across all pages: occurrences, text characters and link text characters.
    seen: int = 1
    chars: int = 0
    linked: int = 0
    # Constant text has a checksum and a sample of page fingerprints. Any other text is a slot.
    constant: int | None = None
    witnesses: Sequence[int] = ()
    # The current page's (position, text) pairs for this term, or None if the page doesn't match it.
    filling: tuple[tuple[int, str], ...] | None = None

    @property
    def is_template_text(self) -> bool:
        return len(self.witnesses) >= MIN_SUPPORT

    def walk(self) -> Iterator[Term]:
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack.extend(term.children)

    def __str__(self) -> str:
        inner = "".join(map(str, self.children))
        if self.tag == TEXT:
            inner = "#slot" if self.constant is None else "#text"
        elif self.tag != GROUP:
            inner = f"<{self.tag}>{inner}</{self.tag}>"
        suffix = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({inner}){suffix}" if suffix else inner


def page_wrapper(html: str, keep_text: bool = False) -> Term:
    """Build the wrapper for a single page, retaining its text if `keep_text` is set."""
    page_tokens = list(tokens(html))
    texts = [token[1] for token in page_tokens if token[0] == TEXT]
    # Fingerprint the longest text so copies of an article count once, even if boilerplate differs.
    fingerprints = (_checksum(max(texts, key=len, default="")),)
    half_page_chars = sum(map(len, texts)) / 2
    stack, siblings = [], []
    for position, (kind, *details) in enumerate(
        [(OPEN, "body", "", PLAIN), *page_tokens, (CLOSE,)]
    ):
        if kind == OPEN:
            stack.append((siblings, details))
            siblings = []
        elif kind == CLOSE:
            children, (siblings, start_tag) = siblings, stack.pop()
            siblings.append(
                _build_element(
                    *start_tag, children, half_page_chars, () if keep_text else None
                )
            )
        else:
            text, link_chars = details
            page_texts = ((position, text),) if keep_text else None
            text_fields = (
                len(text),
                link_chars,
                _checksum(text),
                fingerprints,
                page_texts,
            )
            siblings.append(Term(TEXT, TEXT, PLAIN, (), False, False, 1, *text_fields))
    return siblings[0]


def align(left: Term, right: Term) -> Term:
    """Merge two wrappers with the same label into one that matches everything either matches."""
    if is_constant := left.constant is not None and left.constant == right.constant:
        fingerprints = sorted({*left.witnesses, *right.witnesses})[:MIN_SUPPORT]
    is_unmatched = left.filling is None and right.filling is None
    return Term(
        left.label,
        left.tag,
        left.role,
        _align_sequences(left.children, right.children) if left.tag != TEXT else (),
        left.optional or right.optional,
        left.repeated or right.repeated,
        left.seen + right.seen,
        left.chars + right.chars,
        left.linked + right.linked,
        left.constant if is_constant else None,
        fingerprints if is_constant else (),
        None if is_unmatched else (left.filling or ()) + (right.filling or ()),
    )


def compute_layout_hash(page: Term) -> int:
    """Hash a page's distinct label paths, ignoring their order and frequency."""
    paths = [(0, page)]
    for path_key, term in paths:
        paths.extend((_digest(child.label, path_key), child) for child in term.children)
    return _digest(str(sorted({path_key for path_key, _ in paths})))


def get_keyed_terms(wrapper: Term, host: str) -> list[tuple[int, Term]]:
    """Key each term by both path and position, to match it across the host's wrappers."""
    keyed_terms = []

    def collect_term(term: Term, path_key: int, position_key: int) -> Term:
        keyed_terms.extend([(path_key, term), (position_key, term)])
        return term

    _map_terms(wrapper, collect_term, _digest(host), _digest(host, 1))
    return keyed_terms


def apply_host_stats(
    wrapper: Term, host: str, host_stats: Mapping[int, Mapping]
) -> Term:
    """Return `wrapper` updated with host-wide statistics, keyed as in `get_keyed_terms`.

    Character counts are rescaled to the host averages. Text that is constant at its position but
    lacks the support to count as template text falls back to the statistics for its path.
    """

    def update(term: Term, path_key: int, position_key: int) -> Term:
        stats = host_stats[position_key]
        is_conclusive = (
            stats["constant"] is None or len(stats["witnesses"]) >= MIN_SUPPORT
        )
        text_stats = stats if is_conclusive else host_stats[path_key]
        return term._replace(
            repeated=stats["repeated"],
            chars=-(-term.seen * stats["chars"] // stats["seen"]),
            linked=-(-term.seen * stats["linked"] // stats["seen"]),
            constant=text_stats["constant"],
            witnesses=() if text_stats["constant"] is None else text_stats["witnesses"],
        )

    return _map_terms(wrapper, update, _digest(host), _digest(host, 1))


def to_bytes(wrapper: Term) -> bytes:
    return zlib.compress(json.dumps(wrapper).encode())


def from_bytes(stored: bytes) -> Term:
    def decode_term(fields: list) -> Term:
        return Term(*fields[:3], list(map(decode_term, fields[3])), *fields[4:])

    return decode_term(json.loads(zlib.decompress(stored)))


def _map_terms(
    term: Term, func: Callable[[Term, int, int], Term], path_key: int, position_key: int
) -> Term:
    """Apply `func` to each non-group term. Position keys also distinguish same-label siblings."""
    members = [
        m for c in term.children for m in (c.children if c.tag == GROUP else [c])
    ]
    label_counts = Counter(_labels(members))
    seen_counts = Counter()

    def map_child(child: Term) -> Term:
        if child.tag == GROUP:
            group = _build_group(list(map(map_child, child.children)))
            return child._replace(
                children=group.children, chars=group.chars, linked=group.linked
            )
        seen_counts[child.label] += 1
        segment = (
            f"{child.label} {seen_counts[child.label]}/{label_counts[child.label]}"
        )
        return _map_terms(
            child, func, _digest(child.label, path_key), _digest(segment, position_key)
        )

    return func(
        term._replace(children=list(map(map_child, term.children))),
        path_key,
        position_key,
    )


def _build_element(
    tag: str,
    name: str,
    role: str,
    children: list[Term],
    half_page_chars: float,
    page_texts: tuple | None,
) -> Term:
    chars = sum(c.chars for c in children)
    link_chars = sum(c.linked for c in children)
    if (
        role == FURNITURE
        and chars > half_page_chars
        and _is_page_container(tag, children)
    ):
        role = PLAIN
    if name:
        label = f"{tag}.{name}"
    else:
        label = (
            f"{tag}>{children[0].tag}" if tag in CONTAINER_TAGS and children else tag
        )
    return Term(
        f"{label}:{role}",
        tag,
        role,
        children,
        chars=chars,
        linked=link_chars,
        filling=page_texts,
    )


def _is_page_container(tag: str, children: list[Term]) -> bool:
    """Check whether a form or layout element wraps the whole page and so is not boilerplate."""
    descendants = [term for child in children for term in child.walk()]
    has_layout = any(
        term.role and term.tag in ("article", "div", "nav") for term in descendants
    )
    return (
        tag == "form"
        and has_layout
        or any(t.tag == "h1" or t.role == MAIN for t in descendants)
    )


def _align_sequences(left: Sequence[Term], right: Sequence[Term]) -> list[Term]:
    if len(left) == len(right) == 1 and left[0].label == right[0].label:
        return [align(left[0], right[0])]
    for width in range(1, MAX_REPEAT_UNIT_LENGTH + 1):
        if _labels(left) == _labels(right):
            return list(map(align, left, right))
        for unit in _find_mismatched_units(left, right, width):
            left = _collapse_repeats(left, unit)
            right = _collapse_repeats(right, unit)
    aligned = []
    matcher = SequenceMatcher(None, _labels(left), _labels(right))
    for opcode, left_start, left_end, right_start, right_end in matcher.get_opcodes():
        left_terms, right_terms = (
            left[left_start:left_end],
            right[right_start:right_end],
        )
        if opcode == "equal":
            aligned += map(align, left_terms, right_terms)
        else:
            aligned += [
                term._replace(optional=True) for term in (*left_terms, *right_terms)
            ]
    return aligned


def _find_mismatched_units(
    left: Sequence[Term], right: Sequence[Term], width: int
) -> list[tuple]:
    """Find units of `width` labels already marked repeated, or whose repeats explain a mismatch."""
    sides = _labels(left), _labels(right)
    tandem_repeats = {
        labels[i : i + width]
        for labels in sides
        for i in range(len(labels) - 2 * width + 1)
        if labels[i : i + width] == labels[i + width : i + 2 * width]
    }
    known_repeats = {
        _labels(term.children) if term.tag == GROUP else (term.label,)
        for term in (*left, *right)
        if term.repeated
    }
    mismatched = {
        unit
        for unit in tandem_repeats
        if sides[0].count(unit[0]) != sides[1].count(unit[0])
    }
    units = (unit for unit in known_repeats | mismatched if len(unit) == width)
    # Groups never nest directly, so a wrapper is at most twice as deep as its pages.
    return sorted(
        u for u in units if width == 1 or not any(label[0] == "(" for label in u)
    )


def _collapse_repeats(terms: Sequence[Term], unit: tuple[str, ...]) -> list[Term]:
    """Collapse each consecutive run of `unit` in `terms` into a single repeated term."""
    labels = _labels(terms)
    width = len(unit)
    collapsed = []
    pos = 0
    while pos < len(terms):
        run = []
        while labels[pos : pos + width] == unit:
            run.append(
                terms[pos] if width == 1 else _build_group(terms[pos : pos + width])
            )
            pos += width
        while len(run) > 1:
            run = [*map(align, run[::2], run[1::2]), *run[len(run) // 2 * 2 :]]
        collapsed.append(run[0]._replace(repeated=True) if run else terms[pos])
        pos += not run
    return (
        collapsed if width == 1 else _collapse_repeats(collapsed, (_group_label(unit),))
    )


def _build_group(terms: Sequence[Term]) -> Term:
    return Term(
        _group_label(_labels(terms)),
        GROUP,
        children=terms,
        optional=all(term.optional for term in terms),
        chars=sum(term.chars for term in terms),
        linked=sum(term.linked for term in terms),
        filling=None if all(term.filling is None for term in terms) else (),
    )


def _group_label(unit: tuple[str, ...]) -> str:
    return f"({' '.join(unit)})"


def _labels(terms: Sequence[Term]) -> tuple[str, ...]:
    return tuple([term.label for term in terms])


def _digest(text: str, seed: int = 0) -> int:
    return xxh64_intdigest(text.encode(), seed) >> 1


def _checksum(text: str) -> int:
    return zlib.crc32(text.encode())
