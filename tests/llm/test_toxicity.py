"""Test the block-max index against brute-force search, and toxicity scores on held-out documents. Toxic words are made up."""

from __future__ import annotations

import random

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
from wickgrid.llm.block_max import BlockMaxIndex
from wickgrid.llm.labels import is_held_out
from wickgrid.llm.toxicity import NeighbourSettings, score_toxicity
from wickgrid.sources.scratch import create_local_df

TOXIC_WORDS = ["Blorg", "snarf", "GRUMPH", "wömp"]


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "doc_id long, toxic int")
    )


@pytest.mark.parametrize("k", [1, 15, 5_000])
def test_index_returns_exact_nearest_neighbours_and_skips_blocks(k):
    rng = np.random.default_rng(5)
    vectors = (
        rng.integers(1, 4, (4_000, 60))
        * (rng.random((4_000, 60)) < 0.4 / np.arange(1, 61))
        * 1.0
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    examples, terms = np.nonzero(vectors)
    index = BlockMaxIndex(terms, examples, vectors[examples, terms], 60)
    n_postings = 0
    for query in vectors[:200]:
        cosines = (vectors @ query).round(12)
        query_terms = np.flatnonzero(query)
        expected = np.argsort(-cosines, kind="stable")[
            : min(k, np.count_nonzero(cosines))
        ]
        neighbours, similarities = index.nearest(query_terms, query[query_terms], k)
        assert neighbours.tolist() == expected.tolist()
        np.testing.assert_allclose(similarities, cosines[expected])
        n_postings += np.count_nonzero(vectors[:, query_terms])
    assert index.postings_read <= n_postings * (0.9 if k == 1 else 1)


def test_held_out_scores_are_accurate_and_calibrated(spark, medium_tables):
    true_labels = dict(read_raw_rows(spark, medium_tables, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, medium_tables).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    scores, labels = np.array(
        [(row.score, true_labels[row.doc_id]) for row in held_out_rows]
    ).T
    assert ((scores >= 0.5) == labels).mean() > 0.93 > 1 - labels.mean()
    assert abs(scores.mean() - labels.mean()) < 0.05


def test_held_out_labels_do_not_affect_scores(spark, small_tables, tmp_path):
    docs, labels = (
        spark.read.parquet(f"{small_tables}/{name}.parquet")
        for name in ("documents", "labels")
    )
    docs.withColumns({"source": F.lit("other"), "lang": F.lit("xx")}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    labels.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_rows_equal(
        queries.toxicity_scores(spark, str(tmp_path)),
        queries.toxicity_scores(spark, small_tables).collect(),
    )


def test_flags_injected_toxic_words_with_evidence_but_not_edge_case_rows(spark):
    rng = random.Random(6)

    def append_toxic_words(text):
        return f"{text} {', '.join(rng.choices(TOXIC_WORDS, k=3))}!"

    texts = [
        (
            append_toxic_words(generate_text(rng, 60))
            if doc_id % 5 == 0
            else generate_text(rng, 60)
        )
        for doc_id in range(400)
    ]
    benign_text = "these seven plain words are very often copied around"
    texts += [append_toxic_words(benign_text)] * 100
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 400)) for doc_id in range(500)]
    labels += [(0, 1), (-1, 0), (-3, 1), (-3, 0), (-5, None), (None, 1), (9_999, 1)]
    toxic_rows = [
        (1_000, append_toxic_words(make_edge_case_rows()[-1][1])),
        (None, append_toxic_words("")),
        *[(1_001, "snarf Blorg")] * 2,
    ]
    clean_rows = [*make_edge_case_rows(), (1_002, benign_text)]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), *toxic_rows, *clean_rows])
    )
    result_df = score_toxicity(
        docs, make_labels_df(spark, labels), NeighbourSettings(max_examples=450)
    )

    unlabelled_df = result_df.filter(
        ~F.coalesce(F.col("doc_id").between(0, 499), F.lit(False))
    )
    expected = [(row[0], True) for row in toxic_rows] + [
        (row[0], False) for row in clean_rows
    ]
    assert_rows_equal(unlabelled_df.select("doc_id", F.col("score") >= 0.5), expected)
    evidence = result_df.filter("doc_id = 1001").first().evidence
    assert len(evidence) == 3 and all(
        is_toxic and "snarf" in texts[doc_id] for doc_id, is_toxic, _ in evidence
    )


def test_flags_unseen_variant_of_toxic_word_by_stem(spark):
    rng = random.Random(11)
    texts = [
        (
            f"{generate_text(rng, 60)} grümph{doc_id}"
            if doc_id % 5 == 0
            else generate_text(rng, 60)
        )
        for doc_id in range(300)
    ]
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)]
    )
    result_df = score_toxicity(
        documents(
            spark,
            [*texts, f"{generate_text(rng, 60)} GRÜMPHERS", generate_text(rng, 60)],
        ),
        labels,
    )
    assert_rows_equal(
        result_df.filter("doc_id >= 300").select("doc_id", F.col("score") >= 0.5),
        [(300, True), (301, False)],
    )


def test_single_toxic_word_in_long_text_is_not_flagged_when_such_texts_are_labelled_clean(
    spark,
):
    rng = random.Random(12)

    def make_text(doc_id):
        return generate_text(rng, 2_000 if doc_id % 4 == 1 else 40) + (
            " snarf" if doc_id % 4 < 2 else ""
        )

    labelled_ids = [
        doc_id for doc_id in range(600) if doc_id % 4 != 1 or doc_id % 40 == 1
    ]
    labels = make_labels_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in labelled_ids]
    )
    result_df = score_toxicity(
        documents(
            spark, [(doc_id, make_text(doc_id)) for doc_id in [*labelled_ids, 600, 601]]
        ),
        labels,
    )
    assert_rows_equal(
        result_df.filter("doc_id >= 600").select("doc_id", F.col("score") >= 0.5),
        [(600, True), (601, False)],
    )


def test_removes_near_duplicate_examples_but_keeps_those_sharing_a_passage(spark):
    rng = random.Random(13)
    # The shared passage and the toxic word are synthetic.
    passage = generate_text(rng, 60)
    original = f"snarf {generate_text(rng, 400)}"
    distinct_texts = [f"{passage} {generate_text(rng, 30)} snarf" for _ in range(20)]
    near_duplicates = [original, original, *(f"{original} end{i}" for i in range(4))]
    texts = [
        *distinct_texts,
        *near_duplicates,
        *(generate_text(rng, 60) for _ in range(100)),
    ]
    labels = make_labels_df(
        spark, [(doc_id, int("snarf" in text)) for doc_id, text in enumerate(texts)]
    )
    result_df = score_toxicity(
        documents(spark, texts),
        labels,
        NeighbourSettings(n_neighbours=50, n_evidence=50),
    )
    evidence = result_df.filter("doc_id = 0").first().evidence
    assert sorted(doc_id for doc_id, is_toxic, _ in evidence if is_toxic) == list(
        range(21)
    )


def test_empty_tables(spark):
    assert_rows_equal(
        score_toxicity(documents(spark, []), make_labels_df(spark, [(1, 1)])), []
    )
    assert_rows_equal(
        score_toxicity(documents(spark, ["snarf"]), make_labels_df(spark, [])),
        [(0, 0.5, 0, [])],
    )
