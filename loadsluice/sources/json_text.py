"""Strict JSON parsing that preserves the original text of every value.

Spark's parsers ignore trailing content and normalize `1.10` to `1.1`, so JSON is parsed in Python
on the executors instead.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Callable, Iterator, Sequence

from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SPACE = re.compile(r"[ \t\n\r]*")
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")
# A parse error this close to the end of the buffer may just be a token split across chunks.
_MAX_TOKEN_LENGTH = 16


class _Integer(str):
    """The raw text of a JSON number with no decimal point or exponent."""


def read_page(
    body: str | None, keys: Sequence[str] | None
) -> tuple[int | None, list[dict]] | None:
    """Parse `body` into `(next_cursor, records)`. Return None unless it is exactly one valid page.

    Each record maps `keys` (default: all of its keys) to text. Strings are decoded, nulls become
    None, and other values keep their raw JSON. Duplicate keys use the last value. Non-object
    elements are treated as empty objects.
    """
    try:
        page = _decoder().decode(body or "")
    except (ValueError, RecursionError):
        return None
    if type(page) is not dict or type(page.get("records")) is not list:
        return None
    cursor = page.get("next_cursor")
    if cursor is not None:
        if (
            type(cursor) is not _Integer
            or len(cursor) > 20
            or not -(2**63) <= int(cursor) < 2**63
        ):
            return None
    records = []
    raw_records = None
    has_escapes = "\\u" in body
    for index, element in enumerate(page["records"]):
        element = element if type(element) is dict else {}
        record = {key: element.get(key) for key in (element if keys is None else keys)}
        for key, value in record.items():
            if type(value) in (bool, list, dict):
                raw_records = raw_records or extract_raw_records(body)
                record[key] = _parse_raw_members(raw_records[index])[key]
        if has_escapes:
            record = {
                _sanitize_surrogates(key): value and _sanitize_surrogates(value)
                for key, value in record.items()
            }
        records.append(record)
    return cursor and int(cursor), records


def extract_raw_records(body: str) -> list[str]:
    """Return the raw JSON of each record. `body` must be a page that `read_page` accepts."""
    return list(_iter_raw_items(_parse_raw_members(body)["records"]))


def iter_array_elements(read: Callable[[int], str], chunk_size: int) -> Iterator[str]:
    """Yield each element's raw JSON. Raise ValueError unless the stream is exactly one array."""
    raw_decode, buffer, pos, at_eof = _decoder().raw_decode, "", 0, False

    def fill_buffer() -> None:
        nonlocal buffer, pos, at_eof
        chunk = read(max(chunk_size, len(buffer) - pos))
        buffer, pos, at_eof = buffer[pos:] + chunk, 0, not chunk

    def peek_non_whitespace() -> str:
        nonlocal pos
        while (pos := _SPACE.match(buffer, pos).end()) == len(buffer) and not at_eof:
            fill_buffer()
        return buffer[pos : pos + 1]

    def find_element_end() -> int:
        while True:
            try:
                end = raw_decode(buffer, pos)[1]
                if at_eof or end < len(buffer) - _MAX_TOKEN_LENGTH:
                    return end
            except json.JSONDecodeError as error:
                maybe_truncated = (
                    error.pos >= len(buffer) - _MAX_TOKEN_LENGTH
                    or "Unterminated" in error.msg
                )
                if at_eof or not maybe_truncated:
                    raise ValueError(f"an element is not JSON: {error.msg}") from error
            except RecursionError as error:
                raise ValueError("an element is nested too deeply") from error
            fill_buffer()

    if (delimiter := peek_non_whitespace()) != "[":
        raise ValueError("the file is no JSON array")
    while delimiter != "]":
        pos += 1
        if peek_non_whitespace() == "]" and delimiter == "[":
            break
        end = find_element_end()
        yield buffer[pos:end]
        pos = end
        if (delimiter := peek_non_whitespace()) not in (",", "]"):
            raise ValueError("the array breaks off")
    pos += 1
    if peek_non_whitespace():
        raise ValueError("text follows the array")


def _decoder() -> json.JSONDecoder:
    # parse_constant=int deliberately rejects NaN and Infinity.
    return json.JSONDecoder(parse_int=_Integer, parse_float=str, parse_constant=int)


def _iter_raw_items(container: str) -> Iterator[str]:
    """Yield raw JSON for the elements of a valid array or the keys and values of a valid object.

    Object keys and values alternate.
    """
    raw_decode = _decoder().raw_decode
    pos = _SPACE.match(container).end()
    while container[pos] not in "]}":
        start = _SPACE.match(container, pos + 1).end()
        if container[start] in "]}":
            return
        end = raw_decode(container, start)[1]
        yield container[start:end]
        pos = _SPACE.match(container, end).end()


def _parse_raw_members(raw_object: str) -> dict[str, str]:
    items = _iter_raw_items(raw_object)
    return {json.loads(key): value for key, value in zip(items, items)}


def _sanitize_surrogates(text: str) -> str:
    """Replace lone surrogates, which JSON escapes can produce but UTF-8 can't encode."""
    return _LONE_SURROGATE.sub("\ufffd", text)
