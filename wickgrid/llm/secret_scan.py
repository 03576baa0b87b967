"""Detect credentials and classify them as examples or live secrets by distinct owner count, using only Spark SQL.

A value published by many unrelated owners is assumed to be copied from documentation. A random-looking value with a
single owner is likely to be real. Values are hashed on extraction, so plaintext secrets are never shuffled or written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickgrid.llm.expressions import let
from wickgrid.operators.joins import SizedLookup
from wickgrid.sources.scratch import stage


@dataclass(frozen=True)
class Detector:
    """A regex whose capture ``group`` is the credential. Base detector matches are reported regardless of ownership."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 0
    must_match: str | None = None
    base: bool = True


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
    Detector(
        "opaque",
        r"[A-Za-z0-9_+-]{20,}",
        must_match=r"\A(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9][A-Za-z])",
        base=False,
    ),
)
BASE_KINDS = [detector.kind for detector in DETECTORS if detector.base]
SPAN_KINDS = [*BASE_KINDS, "live"]

# Common placeholders used instead of real credentials.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|change_?me|placeholder|your[_-]|password|x{4}|123456|0{6}"


@dataclass(frozen=True)
class OwnershipRules:
    """Classification thresholds: examples have at least ``example_owners`` owners, live values at most ``live_owners``."""

    example_owners: int = 3
    live_owners: int = 1
    min_distinct_chars: int = 8


def _matches(detector_index: int, rules: OwnershipRules) -> Column:
    """Extract a detector's leftmost non-overlapping matches.

    ``advance`` is the number of code points from the end of the previous match to the end of this one.
    """
    detector = DETECTORS[detector_index]

    def build_match_struct(match: Column, gap: Column, value: Column) -> Column:
        has_min_length = F.length(value) >= detector.min_chars
        has_min_distinct_chars = (
            F.size(F.array_distinct(F.split(value, ""))) >= rules.min_distinct_chars
        )
        return F.struct(
            F.lit(detector_index).alias("detector"),
            (F.length(gap) + F.length(match)).alias("advance"),
            F.length(match).alias("match_chars"),
            F.length(value).alias("value_chars"),
            (
                has_min_length & value.rlike(detector.must_match)
                if detector.must_match
                else has_min_length
            ).alias("valid"),
            F.sha2(value, 256).alias("value_hash"),
            (
                has_min_distinct_chars
                & value.rlike("[0-9]")
                & ~value.rlike(_PLACEHOLDER_PATTERN)
            ).alias("looks_live"),
        )

    def extract_matches(gaps: Column) -> Column:
        return F.transform(
            F.regexp_extract_all("text", F.lit(detector.pattern), 0),
            lambda match, index: let(
                F.regexp_extract(match, detector.pattern, detector.group),
                lambda value: build_match_struct(match, gaps[index], value),
            ),
        )

    matches = let(F.split("text", detector.pattern), extract_matches)
    return F.when(F.col("text").rlike(detector.pattern), matches).otherwise(F.array())


def _locate_matches(scanned: DataFrame) -> DataFrame:
    matches = scanned.select(
        "row",
        "doc_id",
        "repository",
        "owner",
        F.posexplode("matches").alias("index", "match"),
    )
    cumulative_window = (
        Window.partitionBy("row", "detector")
        .orderBy("index")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.col("end")
    return (
        matches.select("*", "match.*")
        .withColumn("end", F.sum("advance").over(cumulative_window))
        .filter("valid")
        .select(
            "row",
            "doc_id",
            "repository",
            "owner",
            F.lit([detector.kind for detector in DETECTORS])[F.col("detector")].alias(
                "kind"
            ),
            (end - F.col("match_chars")).alias("start"),
            (end - F.col("value_chars")).alias("value_start"),
            "end",
            "value_hash",
            "looks_live",
        )
    )


def _classify_values(candidates: DataFrame, rules: OwnershipRules) -> DataFrame:
    """Classify each value, counting its repositories and owners in stages to avoid skew on very common values."""
    value_keys = ["value_hash", "looks_live"]
    by_owner = (
        candidates.select(*value_keys, "owner", "repository")
        .distinct()
        .groupBy(*value_keys, "owner")
        .count()
    )
    value_counts = by_owner.groupBy(*value_keys).agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )
    verdict = (
        F.when(F.col("n_owners") >= rules.example_owners, "example")
        .when(~F.col("looks_live"), "placeholder")
        .when(F.col("n_owners") <= rules.live_owners, "live")
        .otherwise("shared")
    )
    return value_counts.select(
        "value_hash", "n_repositories", "n_owners", verdict.alias("verdict")
    )


def _make_span(kind: Column, start_col: str) -> Column:
    return F.struct(
        F.col(start_col).alias("start"),
        F.array_position(F.lit(SPAN_KINDS), kind).alias("rank"),
        "end",
    )


def _format_spans(spans: Column) -> Column:
    def format_span(span: Column) -> Column:
        return F.concat_ws(
            ":", F.lit(SPAN_KINDS)[span["rank"] - 1], span["start"], span["end"]
        )

    return F.concat_ws(",", F.transform(F.sort_array(spans), format_span))


class SecretScan:
    """Scan the full document texts for credentials in a single pass and expose the results as DataFrames.

    ``repository`` and ``owner`` are column expressions on ``docs`` and default to ``doc_id`` and ``source``. A null
    owner or repository counts as one distinct value. Null text is treated as empty. Every input row is reported,
    including duplicates and rows with a null id, but duplicates do not inflate the owner or repository counts. Other
    columns are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        repository: Column | None = None,
        owner: Column | None = None,
        rules: OwnershipRules = OwnershipRules(),
    ):
        self._scanned = stage(
            docs.select(
                F.monotonically_increasing_id().alias("row"),
                "doc_id",
                (F.col("doc_id") if repository is None else repository).alias(
                    "repository"
                ),
                (F.col("source") if owner is None else owner).alias("owner"),
                F.concat(
                    *(_matches(index, rules) for index in range(len(DETECTORS)))
                ).alias("matches"),
            )
        )
        self._candidates = stage(_locate_matches(self._scanned))
        self._values = _classify_values(self._candidates, rules)

    def values(self) -> DataFrame:
        """Return ``value_hash, n_repositories, n_owners`` and the ``verdict``: example, placeholder, live or shared."""
        return self._values

    def findings(self) -> DataFrame:
        """Return each candidate match with its ``kind``, verdict and code point offsets ``start, value_start, end``."""
        return (
            SizedLookup(self._values, ["value_hash"])
            .join(self._candidates)
            .drop("looks_live")
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, counts by kind and verdict, ``base_spans`` and ``spans`` for each input row.

        Spans are formatted as ``kind:start:end`` and sorted by start and kind. ``spans`` contains the base matches plus
        a ``live`` span for every live value, including values that no base detector matched.
        """
        kind, verdict = F.col("kind"), F.col("verdict")
        counts = {f"n_{name}": F.count_if(kind == name) for name in BASE_KINDS}
        for name in ("live", "example"):
            counts[f"n_{name}_values"] = F.size(
                F.collect_set(F.when(verdict == name, F.col("value_hash")))
            )
        findings_by_row = (
            self.findings()
            .groupBy("row")
            .agg(
                *(count.cast("long").alias(name) for name, count in counts.items()),
                F.collect_list(
                    F.when(kind.isin(BASE_KINDS), _make_span(kind, "start"))
                ).alias("base"),
                F.collect_set(
                    F.when(verdict == "live", _make_span(F.lit("live"), "value_start"))
                ).alias("live"),
            )
        )
        return self._scanned.join(findings_by_row, "row", "left").select(
            "doc_id",
            *(F.coalesce(name, F.lit(0)).alias(name) for name in counts),
            _format_spans(F.col("base")).alias("base_spans"),
            _format_spans(F.concat("base", "live")).alias("spans"),
        )
