"""Tests for near-duplicate grouping against a brute-force all-pairs reference."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    read_raw_rows,
    with_conflicting_columns,
)
from wickgrid.llm import queries
from wickgrid.llm.collisions import SimilaritySettings
from wickgrid.llm.near_duplicates import (
    BLOCK_NODES,
    drop_near_duplicates,
    group_near_duplicates,
)
from wickgrid.llm.shingles import (
    make_minhash_multipliers,
    build_shingle_set,
    signature,
    hash_words,
)

TRIGRAM_SIMILARITY = SimilaritySettings(shingle_words=3, percent=85)


def compute_expected_groups(rows, similarity):
    def extract_shingles(text):
        words = re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        )
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(similarity.shingle_words, len(words)))
                )
            )
        )

    shingle_sets = [extract_shingles(row[1]) for row in rows]
    groups = [{i} for i in range(len(rows))]
    for a, b in itertools.combinations(range(len(rows)), 2):
        n_common = len(shingle_sets[a] & shingle_sets[b])
        if n_common and 100 * n_common >= similarity.percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_common
        ):
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    min_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingles), min_id, row[0] == min_id)
        for row, shingles, min_id in zip(rows, shingle_sets, min_ids)
    ]


def test_sample_data_groups_match_reference(spark, medium_tables):
    expected = compute_expected_groups(
        read_raw_rows(spark, medium_tables, "documents", "doc_id", "text"),
        TRIGRAM_SIMILARITY,
    )
    assert_rows_equal(queries.near_duplicate_groups(spark, medium_tables), expected)


@pytest.mark.parametrize("similarity", [TRIGRAM_SIMILARITY, SimilaritySettings()])
def test_groups_spanning_many_tiles_stay_connected(spark, similarity):
    rng = random.Random(7)
    texts = [generate_text(rng, 150)]
    for _ in range(260):
        texts.append(
            replace_random_words(
                rng, rng.choice([texts[0], rng.choice(texts)]), rng.randint(1, 6)
            )
        )
    shared_prefix = generate_text(rng, 100)
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(2, 60))}" for _ in range(100)
    ] + [texts[5]] * 150
    rows = list(enumerate(rng.sample(texts, len(texts))))
    expected = compute_expected_groups(rows, similarity)
    assert 50 < sum(row[-1] for row in expected) < 250

    session = spark.newSession()
    session.conf.set(BLOCK_NODES.key, 10)
    assert_rows_equal(
        group_near_duplicates(documents(session, rows), similarity), expected
    )


@pytest.mark.usefixtures("tiny_limits")
def test_edge_case_rows_and_threshold_boundary(spark):
    def make_numbered_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 2))

    texts = [
        make_numbered_text("a", 100),
        make_numbered_text("a", 85),
        make_numbered_text("b", 100),
        make_numbered_text("b", 84),
    ]
    texts += ["Two words", "two\tWORDS ", "words two", "two", "É", "é", ""]
    texts.append(
        replace_random_words(random.Random(8), make_edge_case_rows()[-1][1], 9)
    )
    rows = [*make_edge_case_rows(), *enumerate(texts), (None, "two words")]
    result_df = group_near_duplicates(
        with_conflicting_columns(documents(spark, rows)), TRIGRAM_SIMILARITY
    )
    assert_rows_equal(result_df, compute_expected_groups(rows, TRIGRAM_SIMILARITY))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(random.Random(9), 200)
    rows = [
        (5, text),
        (2, text.upper()),
        (2, text.upper()),
        (7, f"{text} more"),
        (8, "other"),
        (9, None),
        (10, None),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(deduplicated_df.select("doc_id"), [(2,), (8,), (9,), (10,)])


def test_minhash_collisions_are_independent_and_match_jaccard_similarity():
    def count_collisions(trial):
        words = [f"{trial}-{i}".encode() for i in range(200)]
        shingle_sets = [
            build_shingle_set(hash_words(b" ".join(doc_words)), 1)
            for doc_words in (words[:185], words[15:])
        ]
        signature_a, signature_b = (
            signature(shingles, make_minhash_multipliers(64))
            for shingles in shingle_sets
        )
        return (signature_a == signature_b).sum()

    counts = np.array([count_collisions(trial) for trial in range(2_000)])
    assert counts.mean() == pytest.approx(64 * 0.85, abs=0.3)
    assert counts.var() == pytest.approx(64 * 0.85 * 0.15, rel=0.15)
    assert counts.min() >= TRIGRAM_SIMILARITY.min_collisions() == 39


def test_rejects_threshold_too_low_for_signature_length():
    with pytest.raises(ValueError, match="cannot find"):
        SimilaritySettings(percent=10)


def test_empty_input(spark):
    assert_rows_equal(group_near_duplicates(documents(spark, [])), [])
