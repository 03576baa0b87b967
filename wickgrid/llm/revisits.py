"""Deduplicate crawl payloads by replacing later captures with WARC revisit records that reference the first."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickgrid.llm.batches import to_utf8_bytes
from wickgrid.operators.joins import SizedLookup, salted_lookup_join

# Below this size, a payload takes less space than the header fields needed to reference it.
MIN_REVISIT_BYTES = 100

_REFERENCE_COLUMNS = {
    "refers_to_id": "record_id",
    "refers_to_url": "url",
    "refers_to_date": "date",
}


def _make_record_id(*key_cols: Column | str) -> Column:
    """Build a deterministic, name-based UUID so that record ids are stable across scans and task retries."""
    digest = F.md5(F.to_json(F.struct(*key_cols)))
    return F.regexp_replace(
        digest, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def build_response_records(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Build a response record per page, dated ``captured_at`` (default: now), with the UTF-8 HTML as its payload.

    A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``. Duplicate rows are treated as
    redeliveries of the same capture and get the same record id. Other columns are ignored.
    """
    warc_date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        "page_id",
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        F.lit(warc_date).alias("date"),
        to_utf8_bytes("html").alias("payload"),
        F.sha2(to_utf8_bytes("html"), 256).alias("payload_digest"),
    )
    return captures.withColumns(
        {
            "payload_bytes": F.length("payload").cast("long"),
            "record_type": F.lit("response"),
            "record_id": _make_record_id("page_id", "url", "date", "payload_digest"),
            **dict.fromkeys(_REFERENCE_COLUMNS, F.lit(None).cast("string")),
        }
    )


def _earliest_capture() -> Column:
    """Aggregate a group to its earliest record's header, ordering by date, page id (nulls last) and record id."""
    return F.min(
        F.struct(
            "date",
            F.col("page_id").isNull().alias("unnumbered"),
            "page_id",
            "record_id",
            "url",
        )
    )


def deduplicate_responses(
    responses: DataFrame, min_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Convert responses with a duplicate payload of at least ``min_bytes`` into revisits of the earliest response.

    Only headers are shuffled by digest, and map-side aggregation reduces them to one per digest per task, so heavily
    duplicated payloads do not cause skew. Each revisit gets a new record id and a null payload. Duplicates of the
    earliest record, which share its id, remain responses.
    """
    by_digest = responses.filter(F.col("payload_bytes") >= min_bytes).groupBy(
        "payload_digest"
    )
    duplicate_digests = (
        by_digest.agg(_earliest_capture().alias("original"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    original = F.col("original")
    is_revisit = original["record_id"] != F.col("record_id")
    updated_cols = {
        "record_type": F.when(is_revisit, "revisit").otherwise("response"),
        "record_id": F.when(
            is_revisit, _make_record_id("record_id", "original")
        ).otherwise(F.col("record_id")),
        "payload": F.when(is_revisit, None).otherwise(F.col("payload")),
        **{
            name: F.when(is_revisit, original[field])
            for name, field in _REFERENCE_COLUMNS.items()
        },
    }
    return (
        SizedLookup(duplicate_digests, ["payload_digest"])
        .join(responses, "left")
        .withColumns(updated_cols)
        .drop("original")
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's ``payload_bytes`` and, if present, ``payload`` from the first response with the same digest.

    ``refers_to`` is that response's page id, and is null for responses. Revisits with no matching response get nulls.
    The input is scanned several times, so stage it first.
    """
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    responses = records.filter(F.col("record_type") == "response")
    originals = responses.groupBy("payload_digest").agg(
        _earliest_capture()["page_id"].alias("refers_to"),
        *(F.first(name).alias(name) for name in payload_cols),
    )
    revisits = records.filter(F.col("record_type") == "revisit").drop(*payload_cols)
    resolved = salted_lookup_join(revisits, originals, ["payload_digest"], "left")
    return responses.unionByName(resolved, allowMissingColumns=True)
