"""Small test corpora. All languages, texts and credentials are synthetic."""

from __future__ import annotations

import random
from hashlib import sha256
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

TEXT_SCHEMA = "doc_id bigint, text string"
DOCUMENT_SCHEMA = f"{TEXT_SCHEMA}, lang string, source string, n_chars bigint"
SYLLABLES = {
    "aa": "th er on an re he in ed nd ha at en es".split(),
    "bb": "sch ung keit ein ber lich tz pf ü ach ge".split(),
    "cc": "ción ñ os ado ue ja ll rr ez mente ga".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "Two Words",
    "ÀÉ İstanbul K ſ  no\xa0break\x1cfile\x85next\x00nul",
    "日本語のテキスト 🙂🙂 e\u0301 it's   they'll\r\n\r\n 12345 ٣٤",
    "same " * 300,
    "a" * 30_000,
]


def generate_prose(seed, n_words: int = 120, lang: str = "aa") -> str:
    """Generate sentences of random words built from the language's syllables."""
    rng, words = random.Random(f"{seed} {lang}"), []
    for i in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        words.append(
            word.capitalize() if i % 9 == 0 else f"{word}." if i % 9 == 8 else word
        )
    return " ".join(words)


def generate_low_quality_text(seed: int) -> str:
    words = generate_prose(seed, 40 + seed % 100).split()
    return [
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        " ".join(f"{word}$$$" for word in words),
        " ".join(word for word in words[:6] for _ in range(20)),
    ][seed % 4]


def build_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Build rows with edge-case texts, a very long text, duplicate rows and IDs, and null IDs."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_prose("long", 200_000)], first_id)
    )
    duplicate_id = first_id + 100
    conflicting_id = first_id + 101
    return rows + [
        *[(duplicate_id, generate_prose("twice"))] * 2,
        (conflicting_id, generate_prose("one")),
        (conflicting_id, generate_prose("other")),
        (None, generate_prose("twice")),
        (None, generate_prose("nameless")),
        (None, None),
    ]


def create_df(spark: SparkSession, rows, schema: str = TEXT_SCHEMA) -> DataFrame:
    return spark.createDataFrame(list(rows), schema).coalesce(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal or output columns."""
    internal_cols = ("key", "row", "member", "count", "id", "_salt", "_hot", "a.b")
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*internal_cols, *names))
    )


def write_tables(root: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{root}/{name}.parquet")
    return str(root)


def digest(content: str | bytes) -> str:
    return sha256(content.encode() if isinstance(content, str) else content).hexdigest()
