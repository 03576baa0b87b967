"""Tests for document metrics against a pure Python reference, and for host-level filtering on synthetic hosts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_raw_rows,
    with_conflicting_columns,
)
from wickgrid.llm import queries
from wickgrid.llm.expressions import extract_host
from wickgrid.llm.host_rules import METRIC_COLUMNS, apply_host_rules, evaluate_hosts
from wickgrid.sources.scratch import create_local_df


def compute_expected_counts(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols, n_dup_lines = len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
        not failed,
    )


def test_sample_data_metrics_match_reference(spark, medium_tables):
    result_df = queries.host_rule_verdicts(spark, medium_tables).select(
        "doc_id", *METRIC_COLUMNS, "base_failed", "kept"
    )
    assert_rows_equal(
        result_df,
        [
            compute_expected_counts(*row)
            for row in read_raw_rows(
                spark, medium_tables, "documents", "doc_id", "text"
            )
        ],
    )


@pytest.mark.usefixtures("tiny_limits")
def test_edge_case_rows_and_rule_boundaries(spark):
    def make_repetitive_text(n_words, n_repeated):
        return " ".join(
            ["la"] * n_repeated + [f"w{i}" for i in range(n_words - n_repeated)]
        )

    boundary_texts = [
        make_repetitive_text(49, 0),
        make_repetitive_text(50, 25),
        make_repetitive_text(50, 26),
        "a a a",
        "a a a a",
        "x\n \nx\r\n \nx",
    ]
    rows = make_edge_case_rows() + list(enumerate(boundary_texts))
    result_df = apply_host_rules(with_conflicting_columns(documents(spark, rows)))
    assert_rows_equal(
        result_df.select("doc_id", *METRIC_COLUMNS, "base_failed", "kept"),
        [compute_expected_counts(*row[:2]) for row in rows],
    )
    assert result_df.filter("host IS NULL").select(
        "host_rate", "host_accepted"
    ).distinct().collect() == [(None, True)]


def test_rejects_spam_host_but_accepts_small_host_with_high_failure_rate(spark):
    rng = random.Random(1)
    counts_by_host = {
        "spam.example": (10, 90),
        "tiny.example": (1, 2),
        **{f"site{n}.example": (27, 3) for n in range(20)},
    }
    rows = [
        (
            generate_text(rng, 80) if i < n_clean else "buy | now",
            f"https://user@{host.upper()}:8080/{i}",
        )
        for host, (n_clean, n_spam) in counts_by_host.items()
        for i in range(n_clean + n_spam)
    ]
    docs = documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    kept_counts_df = (
        apply_host_rules(docs, extract_host("source"))
        .groupBy("host")
        .agg(F.count_if("kept"))
    )
    assert_rows_equal(
        kept_counts_df,
        [
            (host, 0 if host == "spam.example" else n_clean)
            for host, (n_clean, _) in counts_by_host.items()
        ],
    )


def test_shrunk_rates_approximate_posterior_means_under_true_prior(spark):
    rng = np.random.default_rng(2)
    sizes = rng.integers(1, 40, 1_500)
    n_failed = rng.binomial(sizes, rng.beta(2, 8, len(sizes)))
    rows = [
        (host, 0 if n < n_failed[host] else 99, 0, 0, 0, 0)
        for host, size in enumerate(sizes)
        for n in range(size)
    ]
    metrics_df = create_local_df(
        spark, rows, ", ".join(f"{name} long" for name in ("host", *METRIC_COLUMNS))
    )
    shrunk_rates = dict(
        evaluate_hosts(metrics_df).select("host", "shrunk_rate").collect()
    )
    np.testing.assert_allclose(
        [shrunk_rates[host] for host in range(len(sizes))],
        (n_failed + 2) / (sizes + 10),
        atol=0.04,
    )


def test_empty_input(spark):
    assert_rows_equal(apply_host_rules(documents(spark, [])), [])
