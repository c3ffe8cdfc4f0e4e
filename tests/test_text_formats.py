"""Tests for executor-side JSON and CSV parsing against the stdlib. All corruption is synthetic."""

from __future__ import annotations

import csv
import io
import json
import random

import pytest

from loadsluice.sources.file_pieces import iter_csv_records
from loadsluice.sources.json_text import (
    iter_array_elements,
    read_page,
    extract_raw_records,
)

SCALARS = [
    "1.10",
    "-0",
    "1e999",
    "12345678901234567890.10",
    "true",
    "null",
    '"a\\"]\\u00e9"',
    '""',
]


def generate_random_json(rng: random.Random, depth: int = 0) -> str:
    members = [
        generate_random_json(rng, depth + 1)
        for _ in range(rng.randrange(3) * (depth < 2))
    ]
    object_body = ",".join(f'"{rng.choice("ab")}" :{member}' for member in members)
    containers = [f"[{' , '.join(members)}]", f"{{{object_body}\n}}"]
    return rng.choice(rng.choices(SCALARS, k=2) + containers)


def maybe_corrupt_text(rng: random.Random, text: str) -> str:
    position = rng.choice([rng.randrange(len(text)), len(text)])
    insertion = rng.choice(["", "", ",", "}", "]", '"', "NaN", ', "x": 1', "\x0b"])
    return text[:position] + insertion + text[position + rng.randrange(2) :]


def parsed(text: str):
    try:
        return json.loads(text, parse_constant=int)
    except ValueError:
        return None


def test_read_page_accepts_only_single_json_object_matching_page_schema():
    rng, n_valid = random.Random(0), 0
    for _ in range(3000):
        cursor = rng.choice(["null", "10", "-3", "1.0", '"5"', "true"])
        body = maybe_corrupt_text(
            rng,
            f'{{"records": [{generate_random_json(rng)}], "next_cursor": {cursor}}}',
        )
        page = parsed(body)
        actual = read_page(body, ["a"])
        is_page = type(page) is dict and type(page.get("records")) is list
        if is_page and type(page.get("next_cursor")) in (int, type(None)):
            n_valid += 1
            assert (actual[0], len(actual[1])) == (
                page.get("next_cursor"),
                len(page["records"]),
            )
            assert list(map(parsed, extract_raw_records(body))) == page["records"]
        else:
            assert actual is None
    assert 300 < n_valid < 2700


def test_read_page_preserves_value_text_regardless_of_other_content():
    rng = random.Random(1)
    for _ in range(1000):
        value = generate_random_json(rng)
        body = (
            f'{{"records": [{generate_random_json(rng)}, {{"a": 0, "a": {value} }}]}}'
        )
        expected = parsed(value) if value[0] in '"n' else value
        assert read_page(body, ["a", "c"])[1][1] == {"a": expected, "c": None}
    lone_surrogate_body = '{"records": [{"a": "\\ud800"}], "next_cursor": 0}'
    assert read_page(lone_surrogate_body, None) == (0, [{"a": "\ufffd"}])


@pytest.mark.parametrize("chunk_size", [1, 7, 10_000])
def test_streams_json_array_with_any_chunk_size(chunk_size):
    rng = random.Random(2)
    for _ in range(1000):
        members = [generate_random_json(rng) for _ in range(rng.randrange(5))]
        text = maybe_corrupt_text(rng, f" [{', '.join(members)}]")
        elements = iter_array_elements(io.StringIO(text).read, chunk_size)
        if type(parsed(text)) is list:
            assert list(map(parsed, elements)) == parsed(text)
        else:
            with pytest.raises(ValueError):
                list(elements)


@pytest.mark.parametrize("chunk_size", [1, 5, 10_000])
def test_splits_csv_only_at_record_boundaries(chunk_size):
    rng, buffer = random.Random(3), io.StringIO()
    rows = [
        ["".join(rng.choices('a,"\r\n', k=4)) for _ in range(3)] for _ in range(300)
    ]
    csv.writer(buffer).writerows(rows)
    records = iter_csv_records(
        io.StringIO(buffer.getvalue(), newline="").read, chunk_size
    )
    assert [next(csv.reader([record])) for record in records] == rows
