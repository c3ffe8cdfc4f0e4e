"""Readers that parse raw payloads in five formats into typed records."""

from __future__ import annotations

from collections.abc import Iterable

from loadsluice.sources.delimited import DriftingFeeds, Extracts
from loadsluice.sources.fixed_width import FixedWidthDrops
from loadsluice.sources.paged_json import PagedCatalogs
from loadsluice.sources.reader import PART, PAYLOAD, Reader
from loadsluice.sources.tables import Inputs, read_inputs, read_table
from loadsluice.sources.workbooks import Workbooks
from loadsluice.specs import SourceSpec

__all__ = [
    "PART",
    "PAYLOAD",
    "READERS",
    "DriftingFeeds",
    "Extracts",
    "FixedWidthDrops",
    "Inputs",
    "PagedCatalogs",
    "Reader",
    "Workbooks",
    "read_inputs",
    "read_table",
    "readers_for",
]

READERS = {
    reader_cls.kind: reader_cls
    for reader_cls in (
        Workbooks,
        Extracts,
        PagedCatalogs,
        FixedWidthDrops,
        DriftingFeeds,
    )
}


def readers_for(
    inputs: Inputs, sources: Iterable[SourceSpec] | None = None
) -> list[Reader]:
    """Create one reader per source kind in `sources` (default: all declared sources)."""
    sources_by_kind: dict[str, list[SourceSpec]] = {}
    for source in inputs.specs if sources is None else sources:
        sources_by_kind.setdefault(source.source_kind, []).append(source)
    return [READERS[kind](inputs, specs) for kind, specs in sources_by_kind.items()]
