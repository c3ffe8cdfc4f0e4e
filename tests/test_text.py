"""Tests for raw text parsing against Python equivalents. The edge-case strings are synthetic."""

from __future__ import annotations

import csv
import io
import random
from datetime import UTC, datetime

from loadsluice.functions import cycles, shapes, sql, text
from loadsluice.sources.delimited import read_fields, read_headers
from tests.brute_force import data
from tests.compare import assert_rows_equal, rows_of

TEXT_FRAGMENTS = [
    "0",
    "1",
    "9",
    "12",
    ".",
    "_",
    "+",
    "-",
    "e",
    "E",
    "x",
    "0x",
    "p",
    "d",
    "f",
    ",",
    " ",
    "\t",
    "\xa0",
    "\u3000",
    "\u200b",
    "\x01",
    "\x1f",
    "~",
    "nan",
    "NaN",
    "inf",
    "Infinity",
    "٣",
    "é",
]


def generate_random_texts(fragments: list[str], n: int) -> list[str]:
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(n)]


def test_number_parsing_blank_detection_and_trimming_match_python(spark):
    texts = {
        *generate_random_texts(TEXT_FRAGMENTS, 30_000),
        None,
        "0x1p3",
        "1.0d",
        "1_000",
        "1e999",
        "2.5e-03",
    }
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    result_df = df.selectExpr("t", text.number("t"), text.is_blank("t"), text.trim("t"))
    for original, number, is_blank, trimmed in rows_of(result_df):
        assert repr(number) == repr(data.number(original)), original
        assert is_blank == data.is_blank(original), original
        assert trimmed == (original and original.strip(data.SPACES)), original


def test_whitespace_matches_unicode_definition():
    assert text.WHITE_SPACE == data.SPACES


def test_pattern_requires_full_match(spark):
    df = spark.createDataFrame([("AB",), ("1",), ("AB\n",), ("AB1",)], "t string")
    assert_rows_equal(df.where(text.matches("t", "^[A-Z]{2}$|1")), [("AB",), ("1",)])


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "a\nb",
        "%_",
        -1.5e-7,
        None,
        [1, 2],
    ]
    row = spark.range(1).selectExpr(*map(sql.literal, values)).first()
    assert list(row) == values


def test_cycle_calendar_uses_utc(spark):
    cycle_end = cycles.cycle_end("11")
    hour_before_end = cycles.add_hours(cycle_end, "-1")
    assert_rows_equal(
        spark.range(1).selectExpr(
            cycle_end, cycles.day_start(hour_before_end), cycles.cycle_year("-1")
        ),
        [(datetime(2025, 1, 1, tzinfo=UTC), datetime(2024, 12, 31, tzinfo=UTC), 2023)],
    )


def test_computes_text_mask_shape_and_outline(spark):
    text_literal = sql.literal("Ström TX-0042")
    exprs = (
        shapes.masked(text_literal),
        shapes.shape(text_literal),
        shapes.outline(shapes.shape(text_literal)),
    )
    assert_rows_equal(
        spark.range(1).selectExpr(*exprs), [("Ström TX-9999", "Aa A-9", "A:Aa9 ")]
    )


def test_csv_files_round_trip(spark):
    rng = random.Random(2)
    fields = generate_random_texts(["a", " ", ",", '"', "\n", "\r\n", "é"], 500) + [
        '"x",' * 20_000
    ]
    files, expected = [], []
    for load_id in range(200):
        header, *records = [rng.choices(fields, k=rng.randint(1, 4)) for _ in range(5)]
        buffer = io.StringIO(newline="")
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_ending = rng.choice(["\n", "\r\n", "\n\r\n"])
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(
            [header, *records]
        )
        files.append((load_id, "feed", rng.choice(["", "\ufeff"]) + buffer.getvalue()))
        expected += [
            (load_id, header, row_no, record) for row_no, record in enumerate(records)
        ]
    files_df = spark.createDataFrame(
        files, "load_id bigint, source_name string, file_text string"
    )
    parsed_df = read_fields(read_headers(files_df))
    assert_rows_equal(
        parsed_df.select("load_id", "header", "row_no", "fields"), expected
    )
