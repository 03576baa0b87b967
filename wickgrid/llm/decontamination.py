"""Detect benchmark items in a corpus, even when their numbers, names or units were changed. Uses only Spark SQL.

Token windows on both sides are hashed in template and literal form, then joined on the hash. The first pass uses only
hashes to find the few candidate documents with a hit. The second pass aligns those with the items, token by token.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickgrid.llm.documents import identity, semi_join_documents, anti_join_documents
from wickgrid.llm.expressions import let
from wickgrid.llm.templates import NAME, PLACEHOLDERS, tokenize_with_template
from wickgrid.operators.joins import SizedLookup
from wickgrid.sources.scratch import stage, stage_with_metrics, workspace

_TOKEN_VARIANTS = ("literal", "template")
# The first pass hashes a seed at every third token. Seeds are two tokens shorter than a window, so every window contains one.
_SEED_STRIDE = 3


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for detecting benchmark leaks.

    Windows have ``window`` tokens; a shorter item forms a single window. A window needs at least ``min_words``
    non-placeholder tokens, so items with fewer are never reported. A document leaks an item if aligned windows cover at
    least ``min_tokens`` of its tokens or the fraction ``min_coverage``. Name substitutions must be one-to-one. Numbers
    and units can be equal by coincidence, so up to the fraction ``slot_tolerance`` may be substituted inconsistently.
    """

    window: int = 8
    min_words: int = 4
    min_tokens: int = 13
    min_coverage: float = 0.8
    slot_tolerance: float = 0.25

    def __post_init__(self) -> None:
        if not _SEED_STRIDE <= self.min_words <= self.window:
            raise ValueError(
                f"min_words must lie between {_SEED_STRIDE} and the window"
            )


def _map_windows(
    tokenized: Column,
    width: int,
    func: Callable[[Column, Column, str], Column],
    stride: int = 1,
) -> Column:
    """Apply ``func(hash, position, variant)`` to each window of a text's literal and template tokens."""

    def map_variant(variant: str, tokens: Column) -> Column:
        def map_window(position: Column) -> Column:
            return func(
                F.xxhash64(*(tokens[position + offset] for offset in range(width))),
                position,
                variant,
            )

        return F.transform(
            F.sequence(F.lit(0), F.size(tokens) - width, F.lit(stride)), map_window
        )

    windows = F.concat(
        *(map_variant(variant, tokenized[variant]) for variant in _TOKEN_VARIANTS)
    )
    return F.when(F.size(tokenized["literal"]) >= width, windows).otherwise(F.array())


def _slice_tokens(tokens: Column, position: Column, width: int) -> Column:
    """Slice a token array by index. Inside a lambda, ``F.slice`` would copy the whole array for each window."""
    return F.array(*(tokens[position + offset] for offset in range(width)))


def _build_benchmark_index(benchmark: DataFrame, rules: LeakRules) -> DataFrame:
    """Return ``item_id, item_tokens, hash, item_position, item_values, item_template`` for each benchmark window."""

    def build_windows(tokenized: Column, width: int) -> Column:
        def to_struct(window_hash: Column, position: Column, variant: str) -> Column:
            return F.struct(
                window_hash.alias("hash"),
                position.alias("item_position"),
                _slice_tokens(tokenized["literal"], position, width).alias(
                    "item_values"
                ),
                _slice_tokens(tokenized[variant], position, width).alias(
                    "item_template"
                ),
                F.size(tokenized["literal"]).alias("item_tokens"),
            )

        return F.when(
            F.least(F.size(tokenized["literal"]), F.lit(rules.window)) == width,
            _map_windows(tokenized, width, to_struct),
        )

    widths = range(rules.min_words, rules.window + 1)
    windows = let(
        tokenize_with_template(F.col("text")),
        lambda tokenized: F.coalesce(
            *(build_windows(tokenized, width) for width in widths)
        ),
    )
    n_words = F.size(
        F.filter("item_template", lambda token: ~token.isin(*PLACEHOLDERS))
    )
    return (
        benchmark.select("item_id", F.inline(windows))
        .filter(n_words >= rules.min_words)
        .distinct()
    )


def _find_candidate_docs(
    docs: DataFrame, index: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return the ``identity`` of each document sharing a seed with the index, a superset of those with a window match."""

    def hash_seeds(tokenized: Column) -> Column:
        return F.concat(
            *(
                _map_windows(
                    tokenized,
                    width - _SEED_STRIDE + 1,
                    lambda seed_hash, *_: seed_hash,
                    _SEED_STRIDE,
                )
                for width in widths
            )
        )

    seeds = [
        F.slice("item_template", 1 + offset, F.size("item_template") - _SEED_STRIDE + 1)
        for offset in range(_SEED_STRIDE)
    ]
    seed_lookup = SizedLookup(
        index.select(
            F.explode(F.array(*map(F.xxhash64, seeds))).alias("hash")
        ).distinct(),
        ["hash"],
    )
    seed_hashes = F.explode(
        let(tokenize_with_template(F.col("text")), hash_seeds)
    ).alias("hash")
    hits = seed_lookup.join(
        docs.select(identity(), "text").select("identity.*", seed_hashes), "left_semi"
    )
    return hits.select(F.struct("doc_id", "text_hash").alias("identity")).distinct()


def _explode_windows(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    def build_windows(tokenized: Column, width: int) -> Column:
        def to_struct(window_hash: Column, position: Column, _: str) -> Column:
            values = _slice_tokens(tokenized["literal"], position, width)
            return F.struct(
                window_hash.alias("hash"),
                position.alias("position"),
                values.alias("values"),
            )

        return _map_windows(tokenized, width, to_struct)

    windows = let(
        tokenize_with_template(F.col("text")),
        lambda tokenized: F.concat(
            *(build_windows(tokenized, width) for width in widths)
        ),
    )
    return docs.select(identity(), "text").select("identity.*", F.inline(windows))


def _count_distinct_pairs(pairs: Column, *fields: str) -> Column:
    return F.size(
        F.array_distinct(
            F.transform(
                pairs, lambda pair: F.concat_ws(" ", *(pair[name] for name in fields))
            )
        )
    )


def _slots_are_consistent(pairs: Column, rules: LeakRules) -> Column:
    """Check that an item's slots are substituted consistently: equal values stay equal and distinct names stay distinct."""
    slots = F.filter(pairs, lambda pair: pair["kind"].isin(*PLACEHOLDERS))
    names = F.filter(slots, lambda pair: pair["kind"] == NAME)
    amounts = F.filter(slots, lambda pair: pair["kind"] != NAME)
    n_name_mappings = _count_distinct_pairs(names, "was", "now")
    n_conflicts = _count_distinct_pairs(amounts, "was", "now") - _count_distinct_pairs(
        amounts, "was"
    )
    is_one_to_one = (n_name_mappings == _count_distinct_pairs(names, "was")) & (
        n_name_mappings == _count_distinct_pairs(names, "now")
    )
    return is_one_to_one & (
        n_conflicts <= rules.slot_tolerance * _count_distinct_pairs(amounts, "place")
    )


def _align_hits(hits: DataFrame, rules: LeakRules) -> DataFrame:
    """Group hits by document, item and alignment offset, and list the item token positions that each group covers.

    If an alignment has inconsistent slot substitutions, only its unchanged windows count.
    """
    pairs = F.transform(
        "values",
        lambda value, offset: F.struct(
            (F.col("item_position") + offset).alias("place"),
            F.col("item_template")[offset].alias("kind"),
            F.col("item_values")[offset].alias("was"),
            value.alias("now"),
        ),
    )
    shift = (F.col("position") - F.col("item_position")).alias("shift")
    unchanged_pairs = F.when(F.col("values") == F.col("item_values"), F.col("pairs"))
    alignments = (
        hits.withColumn("pairs", pairs)
        .groupBy("doc_id", "text_hash", "item_id", "item_tokens", shift)
        .agg(
            F.flatten(F.collect_set("pairs")).alias("pairs"),
            F.flatten(F.collect_set(unchanged_pairs)).alias("unchanged"),
            F.min("position").alias("position"),
        )
    )
    valid_pairs = F.when(
        _slots_are_consistent(F.col("pairs"), rules), F.col("pairs")
    ).otherwise(F.col("unchanged"))
    changed_pairs = F.filter("trusted", lambda pair: pair["was"] != pair["now"])
    position_cols = {
        "covered": F.array_distinct("trusted.place"),
        "changed": F.array_distinct(changed_pairs["place"]),
    }
    return alignments.withColumn("trusted", valid_pairs).withColumns(position_cols)


def _count_distinct_positions(column: str) -> Column:
    return F.size(F.array_distinct(F.flatten(F.collect_set(column))))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document ``identity`` and leaked benchmark ``item_id``.

    ``position`` is the document's first matching token. ``n_matched`` is the number of item tokens matched, ``coverage``
    is the fraction matched, and ``n_changed`` is the number of matched slots with a substituted value.

    Null and empty texts on either side never match. Long texts are not truncated. Duplicate rows and items are counted
    once. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    with workspace() as keep:
        index, metrics = stage_with_metrics(
            _build_benchmark_index(benchmark, rules),
            widths=F.collect_set(F.size("item_values")),
        )
        widths = sorted(metrics["widths"]) or [rules.window]
        candidate_docs = semi_join_documents(
            docs, _find_candidate_docs(docs, index, widths)
        )
        hits = SizedLookup(index, ["hash"]).join(
            _explode_windows(candidate_docs, widths)
        )
        matches = (
            _align_hits(hits, rules)
            .groupBy(
                F.struct("doc_id", "text_hash").alias("identity"),
                "item_id",
                "item_tokens",
            )
            .agg(
                F.min("position").alias("position"),
                _count_distinct_positions("covered").alias("n_matched"),
                _count_distinct_positions("changed").alias("n_changed"),
            )
            .withColumn("coverage", F.col("n_matched") / F.col("item_tokens"))
        )
        is_leak = (F.col("n_matched") >= rules.min_tokens) | (
            F.col("coverage") >= rules.min_coverage
        )
        return keep(stage(matches.filter(is_leak).drop("item_tokens")))


def flag_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items`` and the best match's ``item_id, coverage, n_changed`` for each input row."""
    best_match = F.max(F.struct("coverage", "item_id", "n_changed")).alias("best")
    leaks = (
        find_leaks(docs, benchmark, rules)
        .groupBy("identity")
        .agg(F.count("*").alias("n_items"), best_match)
    )
    return (
        docs.select(identity())
        .join(leaks, "identity", "left")
        .select(
            "identity.doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "best.item_id",
            F.coalesce("best.coverage", F.lit(0.0)).alias("coverage"),
            F.coalesce("best.n_changed", F.lit(0)).alias("n_changed"),
        )
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop documents that leak a benchmark item, preserving all columns; see :func:`find_leaks`."""
    return anti_join_documents(docs, find_leaks(docs, benchmark, rules))
