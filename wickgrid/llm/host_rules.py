"""Host-level quality filtering: if most of a host's documents fail the rules, all of its documents are rejected."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickgrid.llm.batches import map_texts
from wickgrid.operators.joins import SizedLookup
from wickgrid.sources.scratch import stage_with_metrics

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1_000.0)


@dataclass(frozen=True)
class HostRules:
    """Thresholds for the four document rules and for host rejection. Percentages are relative to a document's word count.

    A host is rejected if its shrunk failure rate is more than ``certainty`` posterior standard deviations above both
    ``max_failure_rate`` and the mean rate across all hosts.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 10
    max_failure_rate: float = 0.5
    certainty: float = 1.645

    def failures(self) -> dict[str, Column]:
        """Return each rule's failure condition over the document metric columns, keyed by rule name."""
        n_words = F.col("n_words")
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbol_heavy": 100 * F.col("n_symbols")
            > self.max_symbol_percent * n_words,
            "line_copies": 100 * F.col("n_dup_lines")
            > self.max_dup_line_percent * n_words,
        }


def _count_repeat_words(words: list[bytes]) -> int:
    if len(words) <= 3:
        return 0
    word_ids = np.fromiter(map({}.setdefault, words, count()), np.int32, len(words))
    trigrams = np.stack([word_ids[:-2], word_ids[1:-1], word_ids[2:]])
    order = np.lexsort(trigrams)
    equals_next = ~np.diff(trigrams[:, order]).any(axis=0)
    is_repeated = np.zeros(len(order), bool)
    is_repeated[order[:-1][equals_next]] = is_repeated[order[1:][equals_next]] = True
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(3, bool))))


def _compute_text_metrics(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text.translate(None, _NON_WORD_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeat_words(words),
    )


def compute_document_metrics(docs: DataFrame, host: Column) -> DataFrame:
    """Return ``doc_id, host`` and five metrics over each full text, splitting words on ASCII whitespace.

    The metrics count words, code points in words, symbols from ``#*$%&|<>``, non-blank lines that duplicate an earlier
    line, and words covered by a repeated trigram.
    """
    texts_df = docs.select("doc_id", host.alias("host"), "text")
    return map_texts(
        texts_df,
        "text",
        _compute_text_metrics,
        ", ".join(f"{name} long" for name in METRIC_COLUMNS),
    )


def _estimate_prior_strength(mean: float, variance: float, noise: float) -> float:
    """Estimate the beta-binomial prior strength by the method of moments, from the variance in excess of sampling noise."""
    min_strength, max_strength = _PRIOR_STRENGTH_BOUNDS
    excess_variance = variance - mean * (1 - mean) * noise
    if excess_variance <= 0 or noise >= 1:
        return max_strength
    return min(
        max(mean * (1 - mean) * (1 - noise) / excess_variance - 1, min_strength),
        max_strength,
    )


def evaluate_hosts(metrics_df: DataFrame, rules: HostRules = HostRules()) -> DataFrame:
    """Return one row per host with ``n_docs``, failure counts per rule, and ``n_failed, failure_rate, shrunk_rate, accepted``.

    The shrunk rate is the posterior mean under a beta prior fitted to all hosts. Hosts with few documents are pulled
    toward the overall mean, while large hosts stay close to their observed rate.
    """
    failures = rules.failures()
    counts_df = (
        metrics_df.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("n_docs"),
            *(
                F.count_if(failed).alias(f"n_{rule}")
                for rule, failed in failures.items()
            ),
            F.count_if(F.greatest(*failures.values())).alias("n_failed"),
        )
    )
    n_docs = F.col("n_docs")
    n_failed = F.col("n_failed")
    hosts_df, moments = stage_with_metrics(
        counts_df.withColumn("failure_rate", n_failed / n_docs),
        mean=F.avg("failure_rate"),
        variance=F.var_pop("failure_rate"),
        noise=F.avg(1 / n_docs),
    )
    mean, variance, noise = (
        moments[name] or 0.0 for name in ("mean", "variance", "noise")
    )
    prior_strength = _estimate_prior_strength(mean, variance, noise)
    shrunk_rate = (n_failed + prior_strength * mean) / (n_docs + prior_strength)
    posterior_stddev = F.sqrt(
        shrunk_rate * (1 - shrunk_rate) / (n_docs + prior_strength + 1)
    )
    accepted = shrunk_rate - rules.certainty * posterior_stddev <= max(
        rules.max_failure_rate, mean
    )
    return hosts_df.withColumns({"shrunk_rate": shrunk_rate, "accepted": accepted})


def apply_host_rules(
    docs: DataFrame, host: Column | None = None, rules: HostRules = HostRules()
) -> DataFrame:
    """Return ``doc_id``, the five metrics, ``base_failed``, ``kept``, ``host``, ``host_rate`` and ``host_accepted``.

    A document fails outright if it is too short or repetitive; otherwise it is kept if its host is accepted. ``host``
    is an expression such as ``extract_host("url")`` and defaults to the ``source`` column.

    Null text is treated as empty and fails. Long texts are not truncated. A null host has no rate and is accepted.
    Every input row is counted and produces one output row, including duplicates and rows with a null id. Other columns
    are ignored.
    """
    metrics_df = compute_document_metrics(
        docs, F.col("source") if host is None else host
    )
    host_status_df = evaluate_hosts(metrics_df, rules).select(
        "host", F.col("shrunk_rate").alias("host_rate"), "accepted"
    )
    failures = rules.failures()
    base_failed = failures["too_short"] | failures["repetitive"]
    accepted = F.coalesce("accepted", F.lit(True))
    return (
        SizedLookup(host_status_df, ["host"])
        .join(metrics_df, "left")
        .select(
            "doc_id",
            *METRIC_COLUMNS,
            base_failed.alias("base_failed"),
            (~base_failed & accepted).alias("kept"),
            "host",
            "host_rate",
            accepted.alias("host_accepted"),
        )
    )
