"""Tests for detecting benchmark leaks, both verbatim and with substituted parameters. The questions are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_raw_rows,
    with_conflicting_columns,
)
from wickgrid.llm import queries
from wickgrid.llm.decontamination import drop_leaks, flag_leaks
from wickgrid.sources.scratch import create_local_df

QUESTION_TEMPLATE = "{} walks {} {} to the market and buys {} ripe melons. If {} carries half of them home for {}, how many are left?"
BENCHMARK_ITEMS = [
    (1, QUESTION_TEMPLATE.format("Alice", 3, "miles", 12, "Bob", "Alice")),
    (1, QUESTION_TEMPLATE.format("Alice", 3, "miles", 12, "Bob", "Alice")),
    (2, "name the largest moon of saturn"),
    (3, "12 + 7 * 31 - 4 + 88 / 2 - 19 + 5 = ?"),
    (4, "yes or no"),
    (5, None),
    (6, ""),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return with_conflicting_columns(
        create_local_df(spark, items, "item_id long, text string")
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("tiny_limits")


@pytest.mark.usefixtures("either_join")
def test_flags_leaks_with_consistent_parameter_substitutions(spark):
    rng = random.Random(4)
    original = BENCHMARK_ITEMS[0][1]
    cases = [
        (original, 1, 0),
        (original.upper().replace(" ", "!! "), 1, 0),
        (original.title(), 1, 0),
        (" ".join(original.split()[4:19]), 1, 0),
        (
            QUESTION_TEMPLATE.format("Émile", "2.5", "km", "forty", "Priya", "Émile"),
            1,
            6,
        ),
        ("NAME the largest moon of Saturn!", 2, 0),
        (BENCHMARK_ITEMS[3][1], 3, 0),
        (QUESTION_TEMPLATE.format("Carol", 5, "yards", 9, "Dan", "Erin"), None, 0),
        (QUESTION_TEMPLATE.format("Carol", 5, "yards", 9, "Carol", "Carol"), None, 0),
        (" ".join(original.split()[4:14]), None, 0),
        ("1 2 3 4 5 6 7 8 9 10", None, 0),
        ("yes or no", None, 0),
    ]
    docs = documents(
        spark,
        [
            f"{generate_text(rng, 30)} {passage} {generate_text(rng, 30)}"
            for passage, _, _ in cases
        ],
    )
    result_df = flag_leaks(docs, benchmark(spark)).select(
        "doc_id", "contaminated", "item_id", "n_changed"
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, item_id is not None, item_id, n_changed)
            for doc_id, (_, item_id, n_changed) in enumerate(cases)
        ],
    )


def test_sample_data_leaks_match_13_gram_reference(spark, medium_tables):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.upper())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(text)
            for (text,) in read_raw_rows(spark, medium_tables, "benchmark", "text")
        )
    )
    rows = read_raw_rows(spark, medium_tables, "documents", "doc_id", "text")
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams)) for doc_id, text in rows
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows_equal(
        queries.benchmark_leaks(spark, medium_tables).select("doc_id", "contaminated"),
        expected,
    )


def test_drops_only_contaminated_rows_among_edge_cases(spark):
    leaked_text = BENCHMARK_ITEMS[0][1]
    clean_rows = make_edge_case_rows()
    contaminated_rows = [
        (None, leaked_text),
        (-3, leaked_text),
        (8, leaked_text),
        (8, leaked_text),
        (9, f"{clean_rows[-1][1]} {leaked_text}"),
    ]
    docs = with_conflicting_columns(documents(spark, clean_rows + contaminated_rows))
    clean_df = drop_leaks(docs, benchmark(spark))
    assert clean_df.columns == docs.columns
    assert_rows_equal(clean_df.select("doc_id", "text", "source"), clean_rows)
    expected_flags = [(row[0], False) for row in clean_rows] + [
        (row[0], True) for row in contaminated_rows
    ]
    assert_rows_equal(
        flag_leaks(docs, benchmark(spark)).select("doc_id", "contaminated"),
        expected_flags,
    )


def test_empty_tables(spark):
    assert_rows_equal(flag_leaks(documents(spark, []), benchmark(spark)), [])
    assert_rows_equal(
        flag_leaks(documents(spark, [BENCHMARK_ITEMS[0][1]]), benchmark(spark, [])),
        [(0, False, 0, None, 0.0, 0)],
    )
