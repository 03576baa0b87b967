"""Small test corpora for the text operators. All text, insults and credentials in these tests are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickgrid.sources.scratch import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "identity row host kept score label hash slot block size lane doc slice node tokens n_tokens payload terms a.b"
).split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random lowercase words with occasional commas, periods and newlines."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 2, 2, 3])))
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).strip()


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a documents DataFrame from texts (IDs assigned by position) or ``(doc_id, text[, source])`` tuples."""
    triples = [
        (*row, "web")[:3] if isinstance(row, tuple) else (index, row, "web")
        for index, row in enumerate(rows)
    ]
    records = [
        (doc_id, text, source and "en", source, text and len(text) or None)
        for doc_id, text, source in triples
    ]
    return create_local_df(spark, records, DOCUMENT_SCHEMA)


def pages(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "page_id long, url string, html string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and IDs."""
    rng = random.Random(0)
    duplicate_row = (-3, generate_text(rng, 80), "web")
    return [
        (-1, None, "web"),
        (-2, "", None),
        duplicate_row,
        duplicate_row,
        (-3, generate_text(rng, 70), "web"),
        (-4, " \t\r\n\x0b\x0c", "web"),
        (None, generate_text(rng, 60), "web"),
        (None, None, None),
        (-5, "Ünï  çödé \U0001f600\u00a0x\u2003y\x1cz\x00", "books"),
        (2**62, generate_text(rng, 120_000), "books"),
    ]


def read_raw_rows(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> list[tuple]:
    return [
        tuple(row)
        for row in spark.read.parquet(f"{data_dir}/{table_name}.parquet")
        .select(*columns)
        .collect()
    ]
