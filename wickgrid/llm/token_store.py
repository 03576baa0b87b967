"""Store token ids in a Parquet list column, laid out for single-document lookups and metadata-only reads."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wickgrid.llm.batches import slice_batches, small_batches, to_utf8_bytes
from wickgrid.llm.piece_encoder import PieceEncoder
from wickgrid.operators.series import Series, with_preceding_sum
from wickgrid.session import get_shuffle_partitions
from wickgrid.sources.scratch import stage

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
_RESERVED_COLUMNS = {"doc_id", "text", "n_tokens", "tokens", "file", "row"}


@dataclass(frozen=True)
class StorageLayout:
    """Parquet encoding, compression, row group and page settings for a token store.

    Dictionary encoding bit-packs each token id to the width the vocabulary needs; delta encoding suits ids that are
    numerically close. A page holds at most ``page_documents`` rows, and the page index lets a filter on ``doc_id`` skip
    non-matching pages.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 16 << 20
    page_documents: int = 128
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str]:
        """Return the Spark Parquet writer options for this layout."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding must be dictionary or delta, not {self.encoding}"
            )
        return {
            "compression": self.compression,
            "maxRecordsPerFile": "0",
            "parquet.enable.dictionary": str(self.encoding == "dictionary").lower(),
            "parquet.writer.version": "v2" if self.encoding == "delta" else "v1",
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.row.count.limit": str(self.page_documents),
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": str(self.page_documents),
        }


def encode_documents(
    docs: DataFrame, tokenizer_file: str | None = None, eos_token_id: int = 0
) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``tokens`` (terminated by ``eos_token_id``), preserving row order.

    The tokenizer file is read on the driver, by default from the directory in the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_json = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": tokenizer_json}
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = PieceEncoder(state["definition"])
        for batch in slice_batches(batches, "text"):
            tokens = state["encoder"].encode(batch["text"].to_pylist(), eos_token_id)
            n_tokens = pc.list_value_length(tokens).cast(pa.int64())
            yield batch.drop_columns("text").append_column(
                "n_tokens", n_tokens
            ).append_column("tokens", tokens)

    texts = docs.drop("n_tokens", "tokens").withColumn("text", to_utf8_bytes("text"))
    token_fields = StructType.fromDDL("n_tokens long, tokens array<int>")
    return texts.mapInArrow(
        encode_batches, StructType([*texts.drop("text").schema, *token_fields])
    )


def get_storage_order_key(docs: DataFrame) -> Column | None:
    """Return a sort key that restores a Parquet table's write order, or None if ``docs`` comes from another source.

    A scan does not preserve write order because Spark assigns the largest files to partitions first.
    """
    try:
        file_metadata = docs.metadataColumn("_metadata")
        part_number = F.regexp_extract(
            file_metadata["file_name"], r"\Apart-([0-9]+)", 1
        ).try_cast("long")
        sort_key = F.struct(
            part_number, file_metadata["file_name"], file_metadata["row_index"]
        )
        docs.select(sort_key)
    except AnalysisException:
        return None
    return sort_key


def write_tokens(
    docs: DataFrame,
    path: str,
    metadata: Sequence[str] = (),
    tokenizer_file: str | None = None,
    eos_token_id: int = 0,
    n_shards: int | None = None,
    layout: StorageLayout = StorageLayout(),
    order: Column | None = None,
) -> None:
    """Write ``doc_id``, the ``metadata`` columns, ``n_tokens`` and ``tokens`` to a new directory, sorted by ``doc_id``.

    This sort order suits point lookups. For a store that is read sequentially, pass the read order as ``order``;
    ``doc_id`` is then only a tiebreaker. One file is written per shard, and ``n_shards`` defaults to the number of
    shuffle partitions. Rows are sorted before tokenization because the text is smaller than its token ids.

    Null or empty text produces only the EOS token, and long texts are never truncated. Null document ids sort last.
    Rows with duplicate ids are all written, ordered by text. Other columns are ignored.
    """
    if conflicting_cols := _RESERVED_COLUMNS & set(metadata):
        raise ValueError(f"the store has its own columns {sorted(conflicting_cols)}")
    columns = ["doc_id", *metadata, "text"]
    sort_keys = [F.asc_nulls_last("doc_id")]
    if order is not None:
        columns = [*columns, order.alias("row")]
        sort_keys = [F.asc_nulls_last("row"), *sort_keys]
    shards = docs.select(columns).repartitionByRange(
        n_shards or get_shuffle_partitions(docs.sparkSession), *sort_keys
    )
    encoded = encode_documents(
        shards.sortWithinPartitions(*sort_keys, "text").drop("row"),
        tokenizer_file,
        eos_token_id,
    )
    with small_batches(docs.sparkSession):
        encoded.write.options(**layout.writer_options()).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a token store, adding each row's ``file`` and ``row`` index. Predicate pushdown and column pruning apply."""
    return spark.read.parquet(path).selectExpr(
        "*", "_metadata.file_path AS file", "_metadata.row_index AS row"
    )


def _compute_checksums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = batch["tokens"]
        token_ids = tokens.values.to_numpy().astype("<i4", copy=False)
        checksums = pa.array(
            [
                zlib.crc32(token_ids[start:end])
                for start, end in pairwise(tokens.offsets.to_numpy())
            ],
            pa.int64(),
        )
        n_tokens = pc.list_value_length(tokens).cast(pa.int64())
        yield batch.drop_columns("tokens").append_column(
            "n_tokens", n_tokens
        ).append_column("ids_crc32", checksums)


def describe_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Scan a full token store and return ``doc_id, start, n_tokens, ids_crc32, file, row`` for each document.

    ``start`` is the document's token offset in the store, and ``ids_crc32`` is the CRC-32 of its token ids as
    little-endian 32-bit integers.
    """
    stored = read_tokens(spark, path).select("doc_id", "file", "row", "tokens")
    summary_fields = StructType.fromDDL("n_tokens long, ids_crc32 long")
    with small_batches(spark):
        with_checksums = stage(
            stored.mapInArrow(
                _compute_checksums,
                StructType([*stored.drop("tokens").schema, *summary_fields]),
            )
        )
    shard_index = F.regexp_extract("file", r"/part-([0-9]+)[^/]*\z", 1).cast("int")
    with_offsets = with_preceding_sum(
        with_checksums, Series([], ["row"], shard_index), start=F.col("n_tokens")
    )
    return with_offsets.select(
        "doc_id", "start", "n_tokens", "ids_crc32", "file", "row"
    )
