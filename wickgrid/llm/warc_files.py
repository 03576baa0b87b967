"""Read and write WARC 1.1 archives of HTTP captures, streamed on the executors with one gzip member per record."""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickgrid.llm.batches import SLICE_BYTES, slice_batches, small_batches
from wickgrid.sources.storage import Storage
from wickgrid.sources.task_files import create_file, open_file

# Maps each column to its WARC header field. All except Page-ID are defined by the WARC 1.1 standard.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "page_id": "Page-ID",
    "refers_to_id": "WARC-Refers-To",
    "refers_to_url": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX_SCHEMA = (
    "record_id string, url string, file_name string, offset long, length long"
)
_GZIP_LEVEL = 4
_RECORDS_PER_BATCH = 2_000


def _format_record(record: dict[str, Any]) -> bytes:
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record['payload_bytes']}"
    block = f"{http_headers}\r\n\r\n".encode() + record["payload"]
    fields = {
        field: record[column]
        for column, field in HEADER_FIELDS.items()
        if record[column] is not None
    }
    if record["record_type"] == "revisit":
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Truncated": "length"}
    fields |= {
        "WARC-Payload-Digest": f"sha256:{record['payload_digest']}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}".replace("\r", "%0D").replace("\n", "%0A")
        for name, value in fields.items()
    ]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str) -> None:
    """Write each partition of records as ``archives/part-N.warc.gz`` in a new folder, without a shuffle.

    A Parquet table ``index`` in the same folder stores each record's file, offset and length for random access. It is
    committed last, so it also serves as the completion marker. Line breaks in header values are percent-encoded.
    """
    storage = Storage(records.sparkSession, folder)
    storage.require_absent(folder)
    archives_path = storage.qualified(f"{folder}/archives")
    storage.make_folder(archives_path)
    index_schema = to_arrow_schema(StructType.fromDDL(_INDEX_SCHEMA))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, "payload")
        if (first_slice := next(slices, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        with create_file(f"{archives_path}/{file_name}") as stream:
            for batch in chain([first_slice], slices):
                entries = batch.to_pylist()
                for entry in entries:
                    gzip_member = gzip.compress(
                        _format_record(entry), _GZIP_LEVEL, mtime=0
                    )
                    entry.update(
                        file_name=file_name,
                        offset=stream.tell(),
                        length=len(gzip_member),
                    )
                    stream.write(gzip_member)
                yield pa.RecordBatch.from_pylist(entries, index_schema)

    payload = F.coalesce("payload", F.lit(b"")).alias("payload")
    output_df = records.select(
        *HEADER_FIELDS, "payload_digest", "payload_bytes", payload
    )
    with small_batches(records.sparkSession):
        output_df.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(
            f"{folder}/index"
        )


def _split_records(
    stream: BinaryIO, path: str
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lower-case name, and its content block."""
    for version in iter(stream.readline, b""):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"{path} holds something that is no WARC record")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip(" \t")
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(
                f"record {fields.get('warc-record-id')} of {path} is cut short"
            )
        yield fields, block


def _parse_capture(fields: dict[str, str], block: bytes) -> dict[str, Any]:
    record = {
        column: fields.get(field.lower()) for column, field in HEADER_FIELDS.items()
    }
    header_digest = fields.get("warc-payload-digest", "")
    if record["record_type"] == "revisit":
        return record | {
            "payload_digest": header_digest.removeprefix("sha256:") or None
        }
    payload = block.partition(b"\r\n\r\n")[2]
    actual_digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
    if (
        header_digest.startswith("sha256:")
        and len(header_digest) == len(actual_digest)
        and header_digest != actual_digest
    ):
        raise ValueError(
            f"the payload of record {record['record_id']} does not match its digest"
        )
    digest = (header_digest or actual_digest).removeprefix("sha256:")
    return record | {
        "payload_digest": digest,
        "payload_bytes": len(payload),
        "payload": payload,
    }


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the response and revisit records from all ``.warc`` and ``.warc.gz`` files in a folder, recursively.

    A revisit has null ``payload`` and ``payload_bytes`` until it is resolved. SHA-256 digests are verified and returned
    without the algorithm prefix; other digests keep theirs. A corrupt archive fails the read. If ``payloads`` is false,
    the ``payload`` column is omitted.
    """
    columns = [f"{name} string" for name in (*HEADER_FIELDS, "payload_digest")] + [
        "payload_bytes long"
    ]
    schema = StructType.fromDDL(", ".join(columns + ["payload binary"] * payloads))
    arrow_schema = to_arrow_schema(schema)

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, n_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with io.BufferedReader(open_file(path), 1 << 20) as stream:
                for fields, block in _split_records(stream, path):
                    if fields.get("warc-type") in ("response", "revisit"):
                        records.append(_parse_capture(fields, block))
                        n_bytes += len(block)
                    if n_bytes >= SLICE_BYTES or len(records) >= _RECORDS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(records, arrow_schema)
                        records, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    files = spark.read.load(
        folder,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{warc,warc.gz}",
    )
    return (
        files.select("path")
        .mapInArrow(read_files, schema)
        .withColumn("page_id", F.col("page_id").try_cast("long"))
    )
