"""End-to-end tests of the corpus pipeline on a corpus with injected junk, duplicates and benchmark contamination."""

from __future__ import annotations

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from wickgrid.sources.scratch import create_local_df


def write_input_tables(spark, input_dir, rows, labels, benchmark_items):
    docs = with_conflicting_columns(documents(spark, rows))
    docs.write.parquet(f"{input_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    create_local_df(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return docs.columns


def test_each_stage_removes_its_target_documents(spark, tmp_path):
    rng = random.Random(17)
    benchmark_text = generate_text(rng, 30)
    clean = [
        (
            n,
            generate_text(rng, rng.randint(100, 300)),
            "web" if n % 3 else f"small{n % 2}",
        )
        for n in range(300)
    ]
    junk = [
        (1_000 + n, generate_text(rng, rng.randint(100, 300)).replace(" ", " | "))
        for n in range(60)
    ]
    duplicates = [(2_000 + n, clean[n][1] + " more" * (n % 2)) for n in range(20)]
    contaminated = [
        (
            3_000 + n,
            f"{generate_text(rng, 150)} {replace_random_words(rng, benchmark_text, n % 2)}",
        )
        for n in range(10)
    ]
    labels = [(row[0], 1) for row in clean[::2]] + [(row[0], 0) for row in junk[::2]]
    columns = write_input_tables(
        spark,
        tmp_path,
        clean + junk + duplicates + contaminated + make_edge_case_rows(),
        labels,
        [(1, benchmark_text)],
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(stage_df.columns == columns for stage_df in stage_dfs)
    for stage_df, expected_rows in zip(
        stage_dfs, [clean + duplicates + contaminated, clean + contaminated, clean]
    ):
        assert_rows_equal(
            stage_df.filter(F.col("doc_id").between(0, 9_999)).select("doc_id"),
            [row[:1] for row in expected_rows],
        )
    assert (
        stage_dfs[0].filter("doc_id = -3").count() == 3
        and stage_dfs[1].filter("doc_id = -3").count() == 2
    )

    source_counts = dict(stage_dfs[-1].groupBy("source").count().collect())
    assert (
        source_counts["small0"]
        == source_counts["small1"]
        == 50
        < source_counts["web"]
        < 160
    )
    assert_rows_equal(
        result_df.select("doc_id"), stage_dfs[-1].select("doc_id").collect()
    )

    def read_in_file_order(paths):
        return [
            row
            for path in sorted(paths)
            for row in pq.read_table(path, columns=["doc_id", "source"]).to_pylist()
        ]

    stored_rows = read_in_file_order(
        {row.file.removeprefix("file:") for row in result_df.collect()}
    )
    assert stored_rows == read_in_file_order(
        (tmp_path / "out" / "source_mixing").glob("part-*")
    )
    for source in ("small0", "small1"):
        assert (
            abs(
                sum(
                    row["source"] == source
                    for row in stored_rows[: len(stored_rows) // 2]
                )
                - 25
            )
            <= 8
        )


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    write_input_tables(spark, tmp_path, [], [], [])
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
