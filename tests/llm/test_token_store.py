"""Test stored token ids against whole-text tokenization, and the Parquet layout of the token store."""

from __future__ import annotations

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_raw_rows,
    with_conflicting_columns,
)
from wickgrid.llm import piece_encoder, queries
from wickgrid.llm.piece_encoder import PieceEncoder
from wickgrid.llm.token_store import (
    DEFAULT_TOKENIZER,
    StorageLayout,
    describe_tokens,
    read_tokens,
    get_storage_order_key,
    write_tokens,
)

TEXT_FRAGMENTS = [
    *"ab Z1'.,!?;:<|\n\t\r\x1c\x85\u00a0\u2003\u3000é日\U0001f600",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer_definition())


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    return PieceEncoder(read_tokenizer_definition(request.param)), Tokenizer.from_str(
        read_tokenizer_definition(request.param)
    )


def encode_with_reference(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def compute_expected_token_stats(tokenizer, rows):
    stats, offset = [], 0
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    ):
        token_ids = encode_with_reference(tokenizer, text)
        stats.append(
            (doc_id, offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        offset += len(token_ids)
    return stats


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
    )
)
def test_piece_encoder_matches_reference_tokenizer(encoders, texts):
    encoder, reference = encoders
    assert encoder.encode([text.encode() for text in texts], 0).to_pylist() == [
        encode_with_reference(reference, text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(piece_encoder, "CACHE_BYTES", 2_000)
    encoder = PieceEncoder(read_tokenizer_definition())
    rng = random.Random(10)
    for text in (generate_text(rng, 50) for _ in range(10)):
        assert encoder.encode([text.encode()], 0).to_pylist() == [
            encode_with_reference(tokenizer, text)
        ]


def test_stored_documents_round_trip(spark, small_tables, tokenizer):
    rows = read_raw_rows(spark, small_tables, "documents", "doc_id", "text")
    assert_rows_equal(
        queries.stored_tokens(spark, small_tables),
        compute_expected_token_stats(tokenizer, rows),
    )


def test_edge_case_rows_round_trip(spark, tmp_path, tokenizer):
    write_tokens(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        str(tmp_path / "store"),
        ["source"],
        n_shards=3,
    )
    result_df = describe_tokens(spark, str(tmp_path / "store")).drop("file", "row")
    assert_rows_equal(
        result_df, compute_expected_token_stats(tokenizer, make_edge_case_rows())
    )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_supports_page_skipping_and_column_pruning(
    spark, tmp_path, tokenizer, encoding, stored_as
):
    rng = random.Random(11)
    store_dir = tmp_path / "store"
    texts = [generate_text(rng, 100) for _ in range(1_500)]
    layout = StorageLayout(encoding, row_group_bytes=100_000, page_documents=16)
    write_tokens(
        documents(spark, texts).repartition(5),
        str(store_dir),
        ["source"],
        n_shards=1,
        layout=layout,
    )

    metadata = pq.read_metadata(next(store_dir.glob("part-*")))
    assert metadata.num_row_groups > 1
    for row_group in map(metadata.row_group, range(metadata.num_row_groups)):
        id_column = row_group.column(0)
        tokens_column = row_group.column(3)
        assert (
            id_column.has_column_index
            and tokens_column.has_offset_index
            and stored_as in " ".join(tokens_column.encodings)
        )

    single_doc_df = (
        read_tokens(spark, str(store_dir))
        .filter("doc_id = 777")
        .select("tokens", "row")
    )
    assert single_doc_df.collect() == [
        (encode_with_reference(tokenizer, texts[777]), 777)
    ]
    scan = single_doc_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= layout.page_documents
    assert "tokens:array" not in get_physical_plan(
        read_tokens(spark, str(store_dir)).groupBy("source").sum("n_tokens")
    )


def test_rejects_metadata_columns_with_reserved_names(spark, tmp_path):
    with pytest.raises(ValueError, match="own columns"):
        write_tokens(documents(spark, []), str(tmp_path / "store"), ["tokens"])


def test_empty_input(spark):
    assert_rows_equal(queries.write_and_describe_tokens(documents(spark, [])), [])


def test_store_preserves_source_order_with_uneven_file_sizes(spark, tmp_path):
    rng = random.Random(21)
    docs = with_conflicting_columns(
        documents(
            spark, [generate_text(rng, 600 - 10 * doc_id) for doc_id in range(60)]
        )
    )
    assert get_storage_order_key(docs) is None
    descending_df = docs.withColumn("_metadata", F.lit("extra")).repartitionByRange(
        5, F.desc("doc_id")
    )
    descending_df.sortWithinPartitions(F.desc("doc_id")).write.parquet(
        f"{tmp_path}/mix"
    )
    source_df = spark.read.parquet(f"{tmp_path}/mix")
    write_tokens(
        source_df,
        f"{tmp_path}/tokens",
        n_shards=3,
        order=get_storage_order_key(source_df),
    )

    rows = describe_tokens(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    assert [row.doc_id for row in rows] == list(range(59, -1, -1))
    assert rows[-1].start == sum(row.n_tokens for row in rows[:-1])
