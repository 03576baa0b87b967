"""Test secret spans against a Python regex reference, and classification by ownership. All credentials are fake."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    read_raw_rows,
    with_conflicting_columns,
)
from wickgrid.llm import queries
from wickgrid.llm.secret_scan import SecretScan

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_DETECTORS = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]


def compute_expected_scan(doc_id, text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(REFERENCE_DETECTORS)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    counts = [
        sum(span[1] == rank for span in spans)
        for rank in range(len(REFERENCE_DETECTORS))
    ]
    return (
        doc_id,
        *counts,
        ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans),
    )


def test_stored_document_spans_match_reference(spark, medium_tables):
    expected = [
        compute_expected_scan(*row)
        for row in read_raw_rows(spark, medium_tables, "documents", "doc_id", "text")
    ]
    result_df = queries.secret_ownership(spark, medium_tables)
    assert_rows_equal(
        result_df.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256"),
        [
            (*row, hashlib.sha256(spans.encode()).hexdigest())
            for *row, spans in expected
        ],
    )
    non_live_spans = F.concat_ws(
        ",", F.filter(F.split("spans", ","), lambda span: ~span.startswith("live"))
    )
    assert_rows_equal(
        result_df.select("doc_id", non_live_spans),
        [(row[0], row[-1]) for row in expected],
    )


@pytest.mark.usefixtures("tiny_limits")
def test_edge_cases_and_overlapping_matches(spark):
    rng = random.Random(3)
    fragments = "token|ToKeN|to\u212aen|api_key|apikey|PASSWD|=|=|:| |\"|'|abc|AKIA|MADEUP00|0123456789ab|\U0001f600|\n"
    fuzzed_texts = [
        "".join(rng.choices(fragments.split("|"), k=120)) for _ in range(150)
    ]
    boundary_texts = [
        "token=token: abcdefgh",
        "a" * 23,
        "a" * 24,
        "AKIA" + "Z" * 15,
        "AKIA" + "Z" * 16,
        "token=abcdef " * 5_000,
    ]
    rows = make_edge_case_rows() + list(enumerate(fuzzed_texts + boundary_texts))
    result_df = SecretScan(with_conflicting_columns(documents(spark, rows))).documents()
    expected = [compute_expected_scan(*row[:2]) for row in rows]
    assert_rows_equal(
        result_df.select("doc_id", "n_assign", "n_access", "n_hex", "base_spans"),
        expected,
    )


def test_ownership_separates_examples_from_live_values(spark):
    example_key = "k3y0fTheManua1"
    live_secret = "q7Zp2LmX9wRt"
    shared_token = "u8Vb4NcY1sKe"
    opaque_token = "tok_9fQ2xLm7PzR4vB8nWc5Yd"
    rows = [
        (doc_id, f"api_key = '{example_key}'", f"owner{doc_id % 4}")
        for doc_id in range(8)
    ]
    rows += [
        (10, f"secret: {live_secret}", "acme"),
        (11, f"token={live_secret} token={live_secret}", "acme"),
        (12, "passwd=changeme", "acme"),
    ]
    rows += [
        (13, f"token={shared_token}", "acme"),
        (14, f"token={shared_token}", None),
        (15, f"send {opaque_token}", "acme"),
    ]
    scan = SecretScan(documents(spark, rows))
    expected = [
        (example_key, 8, 4, "example"),
        (live_secret, 2, 1, "live"),
        ("changeme", 1, 1, "placeholder"),
        (shared_token, 2, 2, "shared"),
        (opaque_token, 1, 1, "live"),
    ]
    assert_rows_equal(
        scan.values(),
        [
            (hashlib.sha256(value.encode()).hexdigest(), *rest)
            for value, *rest in expected
        ],
    )
    spans = dict(scan.documents().select("doc_id", "spans").collect())
    assert (spans[0], spans[10], spans[15]) == (
        "assign:0:25",
        "assign:0:20,live:8:20",
        "live:5:30",
    )


def test_empty_input(spark):
    assert_rows_equal(SecretScan(documents(spark, [])).documents(), [])
