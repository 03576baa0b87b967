"""Range candles: each ends at the first trade that pushes its high-low range above a fraction of its open price.

Each candle's start depends on all preceding candles, but a liquid instrument's day must not run in a single task. The
day is split into segments (keyed by the ``stretch`` column) and processed in three passes:

1. A candle carried into a segment can only end on a trade that sets a new segment high or low, and only until the
   segment's own range exceeds the threshold. Each segment precomputes a state transition for those few trades.
2. A sequential, constant-memory scan over these summaries selects the transition that applies to each segment.
3. Each segment splits its trades accordingly, and partial candles that span segments are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickgrid.operators.series import split_into_segments
from wickgrid.operators.trades import distinct_trades, trade_date
from wickgrid.sources.scratch import stage

_DAY_KEY = ["symbol", "trade_date"]
_SEGMENT_KEY = [*_DAY_KEY, "stretch"]
_SEGMENT_SCHEMA = "symbol string, trade_date date, stretch bigint"
# A transition holds the index where the incoming candle ends, the segment's high and low up to that index, the number
# of candles completed after it, and the state of the trailing incomplete candle, if any.
_TRANSITION_FIELDS = {
    "end": "bigint",
    "high": "double",
    "low": "double",
    "n_completed": "bigint",
    "next_open": "double",
    "next_high": "double",
    "next_low": "double",
}


def _find_candle_ends(prices: np.ndarray, divisor: float) -> np.ndarray:
    """Use binary lifting to find the end index of a candle opening at each trade; ``len(prices)`` if it never ends."""
    highs, lows = [prices], [prices]
    while len(highs[-1]) > (step := 1 << (len(highs) - 1)):
        highs.append(np.maximum(highs[-1][:-step], highs[-1][step:]))
        lows.append(np.minimum(lows[-1][:-step], lows[-1][step:]))
    end = np.arange(len(prices))
    high = prices
    low = prices
    threshold = np.abs(prices) / divisor
    for level in reversed(range(len(highs))):
        extended_high = np.maximum(high, highs[level].take(end, mode="clip"))
        extended_low = np.minimum(low, lows[level].take(end, mode="clip"))
        can_extend = (end < len(highs[level])) & (
            extended_high - extended_low <= threshold
        )
        high = np.where(can_extend, extended_high, high)
        low = np.where(can_extend, extended_low, low)
        end += can_extend * (1 << level)
    return end


def _build_transitions(prices: np.ndarray, divisor: float) -> pa.StructArray:
    """Build a transition for each index where an incoming candle could end, starting with -1 for no incoming candle."""
    n = len(prices)
    high = np.maximum.accumulate(prices)
    low = np.minimum.accumulate(prices)
    # A candle that is still open after the first trade has a threshold of at most |first price| / (divisor - 1).
    may_be_open = high[:-1] - low[:-1] <= 1.01 * abs(prices[0]) / (divisor - 1)
    is_new_extreme = (high[1:] > high[:-1]) | (low[1:] < low[:-1])
    candidate_ends = np.concatenate(
        [[-1, 0], np.flatnonzero(may_be_open & is_new_extreme) + 1]
    )

    # Pointer doubling follows the chain of candles from every possible start at once.
    ends = np.append(_find_candle_ends(prices, divisor), n)
    n_completed = (ends < n).astype(np.int64)
    last_start = np.where(ends < n, ends + 1, np.arange(n + 1))
    while n_completed[last_start].any():
        n_completed = n_completed + n_completed[last_start]
        last_start = last_start[last_start]

    suffix_stats = [
        prices,
        np.maximum.accumulate(prices[::-1])[::-1],
        np.minimum.accumulate(prices[::-1])[::-1],
    ]
    start = last_start[candidate_ends + 1]
    next_state = [
        pa.array(values.take(start, mode="clip"), mask=start == n)
        for values in suffix_stats
    ]
    return pa.StructArray.from_arrays(
        [
            candidate_ends,
            high[candidate_ends],
            low[candidate_ends],
            n_completed[candidate_ends + 1],
            *next_state,
        ],
        list(_TRANSITION_FIELDS),
    )


def _propagate_entry_states(
    summaries: Iterator[dict], divisor: float
) -> Iterator[dict]:
    """Scan sorted segments, yielding each one's first candle number and the end index of its incoming candle, if any."""
    day_key = None
    for summary in summaries:
        previous_day_key = day_key
        day_key = [summary[name] for name in _DAY_KEY]
        if day_key != previous_day_key:
            candle_no, open_price, high, low = 1, None, None, None
        no_incoming, *candidates = summary.pop("cases")
        transition = no_incoming
        if open_price is not None:
            threshold = abs(open_price) / divisor
            transition = next(
                (
                    c
                    for c in candidates
                    if max(high, c["high"]) - min(low, c["low"]) > threshold
                ),
                None,
            )
        yield {
            **summary,
            "first_no": candle_no,
            "entering_end": transition and transition["end"],
        }
        if transition is None:
            high, low = max(high, candidates[-1]["high"]), min(
                low, candidates[-1]["low"]
            )
        else:
            candle_no += transition["n_completed"] + (transition is not no_incoming)
            open_price, high, low = (
                transition["next_open"],
                transition["next_high"],
                transition["next_low"],
            )


def _find_completion_indices(
    prices: np.ndarray, incoming_end: int | None, divisor: float
) -> pa.Array:
    """Return the indices of the trades that complete a candle, given the end index of the incoming candle."""
    indices = []
    if incoming_end is not None:
        ends, end = [
            *_find_candle_ends(prices, divisor).tolist(),
            len(prices),
        ], incoming_end
        while end < len(prices):
            indices.append(end)
            end = ends[end + 1]
    return pa.array([end for end in indices if end >= 0], pa.int32())


def _to_list_array(arrays: list[pa.Array]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, arrays)]), pa.concat_arrays(arrays)
    )


def _partial_candle(start: Column, number: Column) -> Column:
    """Build a struct for the partial candle that begins at index ``start`` of a segment."""
    completion_index = F.get("completions", number)
    end = F.coalesce(completion_index, F.size("prices") - 1)
    prices = F.slice("prices", start + 1, end - start + 1)
    return F.struct(
        (F.col("first_no") + number).alias("candle_no"),
        F.get("times", start).alias("first_ts"),
        F.get("times", end).alias("last_ts"),
        F.get("prices", start).alias("open"),
        F.array_max(prices).alias("high"),
        F.array_min(prices).alias("low"),
        F.get("prices", end).alias("close"),
        (end - start + 1).alias("n_trades"),
        completion_index.isNotNull().alias("is_complete"),
    )


def _change_mask(values: pa.Array) -> np.ndarray:
    return np.asarray(pc.not_equal(values[1:], values[:-1]))


def _batches_to_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collect each contiguous run of a day's sorted trades into a segment, identified by its first rank.

    The candles do not depend on how a day is segmented, so a segment can end at any batch or file split boundary. It is
    flagged as a whole day if the trades ranked immediately before and after it belong to other days.
    """
    for batch in filter(len, batches):
        is_rank_gap = np.diff(batch["rank"].to_numpy()) != 1
        is_new_day = _change_mask(batch["symbol"]) | _change_mask(batch["trade_date"])
        offsets = np.flatnonzero(
            np.pad(
                is_rank_gap | is_new_day | _change_mask(batch["stretch"]),
                1,
                constant_values=True,
            )
        )
        is_day_boundary = np.pad(is_new_day & ~is_rank_gap, 1, constant_values=False)[
            offsets
        ]
        keys = batch.select([*_DAY_KEY, "rank"]).take(offsets[:-1]).columns
        list_arrays = [
            pa.ListArray.from_arrays(offsets, batch[name]) for name in ("ts", "price")
        ]
        columns = [
            *keys,
            *list_arrays,
            pa.array(is_day_boundary[:-1] & is_day_boundary[1:]),
        ]
        yield pa.RecordBatch.from_arrays(
            columns, [*_SEGMENT_KEY, "times", "prices", "is_whole_day"]
        )


def _build_segments(trades: DataFrame) -> DataFrame:
    """Return one row per segment of a symbol's day, with ordered arrays of its trade ``times`` and ``prices``.

    A segment's trades are already adjacent after the sort, so ``mapInArrow`` avoids the extra shuffle of a ``groupBy``.
    """
    ranked, series = split_into_segments(
        distinct_trades(trades),
        ["symbol"],
        ["ts", "deal_id", "price"],
        drop=["deal_id"],
    )
    keyed = ranked.withColumns({"trade_date": trade_date(), "stretch": series.stretch})
    schema = f"{_SEGMENT_SCHEMA}, times array<timestamp_ntz>, prices array<double>, is_whole_day boolean"
    return keyed.mapInArrow(_batches_to_segments, schema)


def _compute_entry_states(segments: DataFrame, divisor: float) -> DataFrame:
    """Run passes 1 and 2: compute ``first_no`` and ``entering_end`` for every segment except the first of each day."""
    schema = StructType.fromDDL(
        f"{_SEGMENT_SCHEMA}, first_no bigint, entering_end bigint"
    )
    arrow_schema = to_arrow_schema(schema)

    @F.arrow_udf(
        f"array<struct<{','.join(map(':'.join, _TRANSITION_FIELDS.items()))}>>"
    )
    def transitions_udf(prices: pa.Array) -> pa.Array:
        return _to_list_array(
            [
                _build_transitions(segment.values.to_numpy(), divisor)
                for segment in prices
            ]
        )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = _propagate_entry_states(
            (summary for batch in batches for summary in batch.to_pylist()), divisor
        )
        while chunk := list(islice(states, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    summaries = segments.where("NOT is_whole_day").select(
        *_SEGMENT_KEY, transitions_udf("prices").alias("cases")
    )
    entry_states = (
        summaries.repartition(*_DAY_KEY)
        .sortWithinPartitions(*_SEGMENT_KEY)
        .mapInArrow(scan_partition, schema)
    )
    is_first_segment = (F.col("first_no") == 1) & F.col("entering_end").eqNullSafe(-1)
    return entry_states.where(~is_first_segment).drop(*_DAY_KEY)


def _with_entry_states(segments: DataFrame, divisor: float) -> DataFrame:
    """Add each segment's entry state. Staging the states gives Spark their size, so it can avoid shuffling the trades."""
    joined = segments.join(
        stage(_compute_entry_states(segments, divisor)), "stretch", "left"
    )
    incoming_end = F.when(F.col("first_no").isNull(), -1).otherwise(
        F.col("entering_end")
    )
    return joined.withColumns(
        {"first_no": F.coalesce("first_no", F.lit(1)), "entering_end": incoming_end}
    )


def _pieces(segments: DataFrame, divisor: float) -> DataFrame:
    """Run pass 3: split each segment into the complete or partial candles it contains."""

    @F.arrow_udf("array<int>")
    def completions_udf(prices: pa.Array, incoming_ends: pa.Array) -> pa.Array:
        pairs = zip(prices, incoming_ends.to_pylist())
        return _to_list_array(
            [
                _find_completion_indices(segment.values.to_numpy(), end, divisor)
                for segment, end in pairs
            ]
        )

    with_completions = segments.withColumn(
        "completions", completions_udf("prices", "entering_end")
    )
    starts = F.array_prepend(F.transform("completions", lambda end: end + 1), 0)
    return with_completions.select(
        *_SEGMENT_KEY,
        F.inline(
            F.transform(F.array_remove(starts, F.size("prices")), _partial_candle)
        ),
    )


def range_candles(trades: DataFrame, divisor: float = 200) -> DataFrame:
    """Aggregate each symbol's day into candles that end once ``high - low > abs(open) / divisor``, numbered from 1.

    ``is_complete`` is false only for a day's last candle, and only if its range never exceeded the threshold.
    """
    if divisor < 2:
        raise ValueError(f"divisor must be at least 2, not {divisor}")
    partial_candles = _pieces(
        _with_entry_states(stage(_build_segments(trades)), divisor), divisor
    )
    return partial_candles.groupBy(*_DAY_KEY, "candle_no").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.min_by("open", "stretch").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "stretch").alias("close"),
        F.sum("n_trades").alias("n_trades"),
        F.max("is_complete").alias("is_complete"),
    )
