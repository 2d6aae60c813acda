"""Synthetic documents and helpers for testing the corpus operators."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "ki", "ta", "to", "na", "mu", "shi", "ra"],
    "bb": ["ber", "sch", "ün", "eit", "gen", "lö", "zw", "pf"],
    "cc": ["да", "ко", "ли", "ст", "ны", "ва", "чт", "же"],
}

# Names that collide with the operators' internal columns.
COLLIDING_COLUMN_NAMES = [
    "key",
    "_work0",
    "_WORK1",
    "count",
    "size",
    "root",
    "start",
    "word",
    "label",
    "a.b",
]


def generate_text(num_words: int, seed: int, lang: str = "aa") -> str:
    rng = random.Random(f"{lang}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that collide with internal names."""
    ids, texts = list(zip(*rows)) or ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).select(
        "*", *(lit("mine").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows that cover edge cases.

    Includes null, empty, blank and very long texts; null, duplicate and extreme IDs; and
    duplicate rows.
    """
    duplicate_text = generate_text(60, 901)
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "One"),
        (904, duplicate_text),
        (904, duplicate_text),
        (904, generate_text(50, 902, "cc")),
        (None, generate_text(50, 903, "bb")),
        (None, None),
        (2**63 - 1, "\0 \N{OIL DRUM} A\N{NO-BREAK SPACE}b  É"),
        (-(2**62), generate_text(30_000, 904)),
    ]


def collect_and_verify_rows(result_df: DataFrame, input_rows: list[tuple]) -> list:
    """Collect the result and assert that each input row appears exactly once, unchanged."""
    result_rows = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in result_rows) == Counter(input_rows)
    assert all(
        row[name] == "mine" for row in result_rows for name in COLLIDING_COLUMN_NAMES
    )
    return result_rows


def run_sql(source: str, sql: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "embeddings"):
            connection.read_parquet(f"{source}/{name}.parquet").create_view(name)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()
