"""Parse .xlsx workbooks on executors, streaming rows to Spark as they are decompressed."""

from __future__ import annotations

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from typing import BinaryIO
from xml.etree import ElementTree

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, nvl

from loadsluice.operators.flat_map import flat_map
from loadsluice.session import materialize
from loadsluice.sources.tables import MERGED_RANGES_TYPE, read_table

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER_ROWS = 2
# XML parts up to this size are parsed in memory, which is much faster. Larger ones are streamed.
WHOLE_PART_BYTES = 2**18

_CONTENT_SCHEMA = f"""tab_name string, row_no bigint, cells array<string>, cell_types string,
    shown array<string>, header_top array<string>, header_sub array<string>, merges {MERGED_RANGES_TYPE},
    n_columns int, n_dates bigint, error string"""
# Maps each OOXML cell type to the one-letter code reported in `cell_types`.
_CELL_TYPE_CODES = {
    "n": "n",
    "b": "b",
    "e": "e",
    "s": "t",
    "str": "t",
    "inlineStr": "t",
    "d": "t",
}
_COLUMN = re.compile("[A-Z]{1,3}")
_ADDRESS = re.compile(rf"\$?({_COLUMN.pattern})\$?([0-9]{{1,9}})")
_ESCAPE = re.compile(r"_x([0-9A-Fa-f]{4})_")
# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {
    *range(14, 23),
    *range(27, 37),
    *range(45, 48),
    *range(50, 59),
    *range(71, 82),
}
# Matches literals, colours and conditions in a number format, but not duration tokens like [h].
_FORMAT_LITERALS = re.compile(r'(?i)"[^"]*"|[\\_*].|\[(?!(?:h+|m+|s+)\])[^\]]*\]')


class StorageFailure(Exception):
    """A file couldn't be read from storage. Fails the task without marking the file as corrupt."""


@dataclass(frozen=True)
class _WorkbookContext:
    """Parsing context shared by all tabs of a workbook."""

    archive: zipfile.ZipFile
    strings: list[str]
    date_styles: set[str]
    day_zero: datetime


def open_workbooks(
    files_df: DataFrame,
    keys: list[str],
    open_file: Callable[[dict], BinaryIO] | None = None,
) -> DataFrame:
    """Parse each workbook once, from the binary `content` column or via `open_file` if given.

    The result has each file's `keys` and three record types. A row record has a `row_no`, its raw
    `cells` starting at column 1, and one type code per cell in `cell_types`. A tab record has the
    header rows, `merges`, `n_columns` (the last populated column) and `n_dates`. An unreadable file
    yields an `error` record and no tab records, so any rows emitted before the error are orphaned.

    To split a file's tabs across several rows of `files_df`, set `share` (the split index) and
    `n_shares` (the number of splits).
    """
    key_fields = [
        f"{key} {files_df.schema[key].dataType.simpleString()}" for key in keys
    ]
    parse_file = partial(_try_read_workbook, keys, open_file or _open_content)
    return materialize(
        flat_map(files_df, parse_file, ", ".join([*key_fields, _CONTENT_SCHEMA]))
    )


def select_tabs(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where("merges IS NOT NULL")


def select_data_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the rows below the header, with date-formatted numbers converted to date strings."""
    return parsed_df.where(f"row_no > {HEADER_ROWS}").withColumn(
        "cells", nvl("shown", "cells")
    )


def xlsx_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per cell of all uploaded workbooks, with the size of any merge it anchors."""
    files_df = read_table(spark, folder, "workbook_files").selectExpr(
        "file_id", "file_bytes content"
    )
    parsed_df = open_workbooks(files_df.hint("rebalance"), ["file_id"])
    tab_key = ["file_id", "tab_name"]
    merges_df = (
        select_tabs(parsed_df)
        .selectExpr(*tab_key, "inline(merges)")
        .groupBy(*tab_key, expr("bigint(min_row) AS row_no"), expr("min_col AS col_no"))
        .agg(
            expr("max(max_row - min_row + 1) AS height"),
            expr("max(max_col - min_col + 1) AS width"),
        )
    )
    cell_type = """decode(substring(cell_types, no + 1, 1),
        't', 'text', 'n', 'number', 'b', 'boolean', 'e', 'error')"""
    return (
        parsed_df.join(select_tabs(parsed_df), tab_key, "left_semi")
        .selectExpr(
            *tab_key, "row_no", "cell_types", "posexplode(cells) AS (no, cell_text)"
        )
        .where("cell_text IS NOT NULL")
        .selectExpr(
            *tab_key,
            "row_no",
            "no + 1 AS col_no",
            f"{cell_type} AS cell_type",
            "cell_text",
        )
        .join(merges_df, [*tab_key, "row_no", "col_no"], "left")
        .selectExpr(
            *tab_key,
            "try_cast(row_no AS int) AS row_no",
            "col_no",
            "cell_type",
            "cell_text",
            "coalesce(height, 1) AS merge_rows",
            "coalesce(width, 1) AS merge_cols",
        )
    )


def _open_content(file: dict) -> BinaryIO:
    return io.BytesIO(file["content"] or b"")


def _try_read_workbook(
    keys: list[str], open_file: Callable, file: dict
) -> Iterator[dict]:
    key_values = {key: file[key] for key in keys}
    try:
        with open_file(file) as stream, zipfile.ZipFile(stream) as archive:
            for record in _read_workbook(
                archive, file.get("share", 0), file.get("n_shares", 1)
            ):
                yield key_values | record
    except (MemoryError, StorageFailure):
        raise
    except Exception as error:
        # Corrupt archives raise many different exceptions from zipfile, zlib and the XML parser.
        yield key_values | {"error": f"{type(error).__name__}: {error}"}


def _read_workbook(
    archive: zipfile.ZipFile, split_index: int, n_splits: int
) -> Iterator[dict]:
    (main_part,) = _relationship_targets(
        _read_relationships(archive, ""), "officeDocument"
    )
    rels = _read_relationships(archive, main_part)
    root = ElementTree.fromstring(archive.read(main_part))
    tab_parts = {}
    for sheet in root.iterfind("{*}sheets/{*}sheet"):
        name = _unescape(sheet.attrib["name"])
        if name in tab_parts:
            raise ValueError(f"two tabs are named {name!r}")
        (rel_id,) = (value for key, value in sheet.items() if key.endswith("}id"))
        tab_parts[name] = rels[rel_id][1]
    if not tab_parts:
        raise ValueError("the workbook has no tabs")
    if split_index >= len(tab_parts):
        return
    shared_strings = [
        _rich_text(item)
        for part in _relationship_targets(rels, "sharedStrings")
        for item in _iter_elements(archive, part, "}si")
    ]
    date_styles = set().union(
        *(_date_styles(archive, part) for part in _relationship_targets(rels, "styles"))
    )
    uses_1904 = any(
        e.get("date1904") in ("1", "true") for e in root.iterfind("{*}workbookPr")
    )
    epoch = datetime(1904, 1, 1) if uses_1904 else datetime(1899, 12, 30)
    workbook = _WorkbookContext(archive, shared_strings, date_styles, epoch)
    tabs = []
    for name in list(tab_parts)[split_index::n_splits]:
        tabs.append((yield from _read_tab(workbook, tab_parts[name], name)))
    yield from tabs


def _date_styles(archive: zipfile.ZipFile, part: str) -> set[str]:
    """Return the indices of the cell styles that use a date or time format."""
    styles = ElementTree.fromstring(archive.read(part))
    is_date_format = dict.fromkeys(map(str, _DATE_FORMAT_IDS), True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        tokens = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
        is_date_format[custom_format.get("numFmtId")] = bool(
            re.search("(?i)[ymdhs]", tokens)
        )
    format_ids = (
        style.get("numFmtId") for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        str(i)
        for i, format_id in enumerate(format_ids)
        if is_date_format.get(format_id)
    }


def _date_text(workbook: _WorkbookContext, serial_date: str) -> str:
    try:
        return str(workbook.day_zero + timedelta(days=float(serial_date)))
    except (OverflowError, ValueError):
        return f"day {serial_date}"


def _read_tab(workbook: _WorkbookContext, part: str, name: str):
    """Yield the tab's rows, then return its metadata record."""
    headers = {}
    merges = []
    n_columns = 0
    n_dates = 0
    row_no = 0
    for element in _iter_elements(workbook.archive, part, ("}row", "}mergeCell")):
        if element.tag.endswith("}mergeCell"):
            merges.append(_merged_range(element.attrib["ref"]))
            continue
        row_no = int(element.get("r", row_no + 1))
        if not 0 < row_no < 2**63:
            raise ValueError(f"there is no row {row_no}")
        cells, types, dates, col_no = [], [], {}, 0
        for cell in element:
            address = cell.get("r")
            raw_type = cell.get("t", "n")
            col_no = _column_no(address.rstrip("0123456789")) if address else col_no + 1
            while len(cells) < col_no:
                cells.append(None)
                types.append(" ")
            cells[col_no - 1] = text = _cell_text(cell, raw_type, workbook.strings)
            types[col_no - 1] = _CELL_TYPE_CODES[raw_type]
            if col_no > n_columns and text is not None:
                n_columns = col_no
            if raw_type == "n" and text and cell.get("s", "0") in workbook.date_styles:
                dates[col_no - 1] = _date_text(workbook, text)
        if row_no <= HEADER_ROWS:
            headers[row_no] = cells
        row = {
            "tab_name": name,
            "row_no": row_no,
            "cells": cells,
            "cell_types": "".join(types),
        }
        if dates:
            n_dates += len(dates)
            row["shown"] = [dates.get(i, cell) for i, cell in enumerate(cells)]
        yield row
    return {
        "tab_name": name,
        "header_top": headers.get(1, []),
        "header_sub": headers.get(2, []),
        "merges": merges,
        "n_columns": n_columns,
        "n_dates": n_dates,
    }


def _cell_text(
    cell: ElementTree.Element, raw_type: str, shared_strings: list[str]
) -> str | None:
    """Return the cell's raw value, or the cached result for a formula."""
    for child in cell:
        if child.tag.endswith("}is"):
            return _rich_text(child)
        if child.tag.endswith("}v"):
            if raw_type == "str":
                return _unescape(child.text or "")
            return (
                shared_strings[int(child.text)]
                if raw_type == "s" and child.text
                else child.text
            )
    return None


def _rich_text(element: ElementTree.Element) -> str:
    """Concatenate the element's rich text runs, ignoring phonetic hints."""
    text = ""
    for child in element:
        if child.tag.endswith("}t"):
            text += _unescape(child.text or "")
        elif child.tag.endswith("}r"):
            text += _rich_text(child)
    return text


def _unescape(text: str) -> str:
    """Decode `_xHHHH_` escapes, which represent UTF-16 code units."""
    if "_x" not in text:
        return text
    code_units = _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )


def _column_no(letters: str) -> int:
    if not _COLUMN.fullmatch(letters):
        raise ValueError(f"there is no column {letters!r}")
    col_no = 0
    for letter in letters:
        col_no = col_no * 26 + ord(letter) - ord("A") + 1
    return col_no


def _merged_range(range_ref: str) -> dict:
    addresses = _ADDRESS.findall(range_ref)
    (left, top), (right, bottom) = addresses[0], addresses[-1]
    return {
        "min_row": int(top),
        "min_col": _column_no(left),
        "max_row": int(bottom),
        "max_col": _column_no(right),
    }


def _iter_elements(
    archive: zipfile.ZipFile, part: str, suffixes
) -> Iterator[ElementTree.Element]:
    """Yield elements whose tags end in `suffixes`. In large parts, each is cleared after use."""
    if archive.getinfo(part).file_size <= WHOLE_PART_BYTES:
        with archive.open(part) as stream:
            root = ElementTree.fromstring(stream.read(WHOLE_PART_BYTES + 1))
        yield from [
            element for element in root.iter() if element.tag.endswith(suffixes)
        ]
        return
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffixes):
                yield element
                element.clear()


def _read_relationships(
    archive: zipfile.ZipFile, part: str
) -> dict[str, tuple[str, str]]:
    """Map each relationship ID of `part` to its type and target path in the archive."""
    folder, name = posixpath.split(part)
    rels = ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    )
    resolve = partial(posixpath.join, "/", folder)
    return {
        rel.get("Id"): (
            rel.get("Type"),
            posixpath.normpath(resolve(rel.get("Target")))[1:],
        )
        for rel in rels
    }


def _relationship_targets(rels: dict[str, tuple[str, str]], kind: str) -> list[str]:
    return [path for rel_type, path in rels.values() if rel_type.endswith(f"/{kind}")]
