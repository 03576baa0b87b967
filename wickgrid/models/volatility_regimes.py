"""Detect calm and turbulent regimes with a two-state hidden Markov model per symbol, fitted to log candle ranges.

Each series is split into blocks of bounded length. Tasks reduce each block to its transfer matrix, and only these small
summaries are combined per symbol, so likelihoods and labels exactly match a single sequential pass. Each symbol's
search is warm-started from the fit to its first block, then runs over all its blocks until its own parameters converge.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickgrid import tuning
from wickgrid.errors import NotConvergedError
from wickgrid.functions.numbers import floor_div
from wickgrid.models import two_state_chain as chain
from wickgrid.operators.joins import SizedLookup
from wickgrid.operators.series import candle_series, with_position
from wickgrid.session import get_shuffle_partitions
from wickgrid.sources.scratch import stage, stage_with_metrics

# Fraction of a symbol's mean range that is added to each range to avoid log(0) on flat candles.
_RANGE_FLOOR = 0.1
_ROWS_PER_BATCH = 32
_SEARCH_SCHEMA = "symbol string, model array<double>, value double, step array<double>, is_settled boolean"
_Row = dict[str, Any]


def build_range_blocks(candles: DataFrame) -> DataFrame:
    """Stage one row per block: ``symbol, block, n_blocks`` and arrays of its ``moment`` and ``observations`` values."""
    ranges = candles.select(
        "symbol", "moment", F.abs(F.col("high") - F.col("low")).alias("range")
    )
    block = floor_div(F.col("position"), tuning.CHAIN_BLOCK_ROWS.of(candles))
    indexed = stage(with_position(ranges, candle_series()).withColumn("block", block))
    mean_range = (
        F.when(F.avg("range") > 0, F.avg("range")).otherwise(1.0).alias("usual")
    )
    symbol_stats = SizedLookup(
        indexed.groupBy("symbol").agg(
            mean_range, (F.max("block") + 1).alias("n_blocks")
        ),
        ["symbol"],
    )
    observation = F.log(F.col("range") / F.col("usual") + _RANGE_FLOOR).alias(
        "observations"
    )
    repartitioned = symbol_stats.join(indexed).repartition(
        get_shuffle_partitions(candles.sparkSession), "symbol", "block"
    )
    sorted_rows = F.sort_array(F.collect_list(F.struct("moment", observation))).alias(
        "rows"
    )
    blocks = repartitioned.groupBy("symbol", "block", "n_blocks").agg(sorted_rows)
    return stage(
        blocks.select("symbol", "block", "n_blocks", "rows.moment", "rows.observations")
    )


def _map_rows(df: DataFrame, func: Callable[[_Row], _Row], schema: str) -> DataFrame:
    """Apply a NumPy function to rows holding large arrays. Columns of ``schema`` it does not return pass through."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_row(row: _Row) -> _Row:
        return row | func(
            {
                key: np.array(value) if isinstance(value, list) else value
                for key, value in row.items()
            }
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                records = batch.slice(start, _ROWS_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist(
                    list(map(process_row, records)), arrow_schema
                )

    return df.mapInArrow(process_batches, schema)


def _search_from_row(row: _Row) -> chain.NewtonSearch:
    return chain.NewtonSearch(row["model"], row["value"], row["step"])


def _block_transfers(
    blocks: DataFrame, states: DataFrame, get_models: Callable[[_Row], np.ndarray]
) -> DataFrame:
    """For each symbol in ``states``, return its ``transfers`` in block order under each model from ``get_models``."""

    def compute_transfer(row: _Row) -> _Row:
        return {
            "transfer": chain.reduce_transfers(
                chain.observation_transfers(row["observations"], get_models(row))
            ).ravel()
        }

    blocks_with_state = SizedLookup(states, ["symbol"]).join(blocks.drop("moment"))
    transfers = _map_rows(
        blocks_with_state,
        compute_transfer,
        "symbol string, block long, transfer array<double>",
    )
    sorted_transfers = F.sort_array(F.collect_list(F.struct("block", "transfer")))
    return transfers.groupBy("symbol").agg(
        F.flatten(sorted_transfers["transfer"]).alias("transfers")
    )


def fit_regimes(
    blocks: DataFrame, tolerance: float = 0.01, max_iterations: int = 200
) -> DataFrame:
    """Fit the maximum a posteriori ``model`` per ``symbol``. See ``two_state_chain`` for its five parameters."""

    def fit_first_block(row: _Row) -> _Row:
        search = chain.NewtonSearch(
            chain.select_initial_model(row["observations"]),
            -np.inf,
            np.zeros(chain.N_PARAMETERS),
        )
        for _ in range(max_iterations):
            if not search.is_settled(tolerance):
                search = search.advanced(
                    chain.reduce_transfers(
                        chain.observation_transfers(
                            row["observations"], search.trials()
                        )
                    )
                )
        if row["n_blocks"] > 1:
            search = chain.NewtonSearch(search.model, -np.inf, 0 * search.step)
        return vars(search) | {"is_settled": search.is_settled(tolerance)}

    def advance_search(row: _Row) -> _Row:
        transfers = (
            row["transfers"]
            .reshape(-1, len(chain.IDENTITY_TRANSFER), len(chain.STENCIL))
            .swapaxes(0, 1)
        )
        search = _search_from_row(row).advanced(chain.reduce_transfers(transfers))
        return vars(search) | {"is_settled": search.is_settled(tolerance)}

    searches = _map_rows(
        blocks.where("block = 0").drop("moment"), fit_first_block, _SEARCH_SCHEMA
    )
    converged = []
    for _ in range(max_iterations):
        searches, metrics = stage_with_metrics(
            searches, n_open=F.count_if(~F.col("is_settled"))
        )
        converged.append(searches.where("is_settled").select("symbol", "model"))
        if not metrics["n_open"]:
            return reduce(DataFrame.union, converged)
        unconverged = searches.where("NOT is_settled")
        transfers = _block_transfers(
            blocks, unconverged, lambda row: _search_from_row(row).trials()
        )
        searches = _map_rows(
            transfers.join(unconverged, "symbol"), advance_search, _SEARCH_SCHEMA
        )
    raise NotConvergedError(
        f"some symbols' models still move after {max_iterations} iterations"
    )


def label_regimes(blocks: DataFrame, models: DataFrame) -> DataFrame:
    """Label each candle with its most likely regime given the full series: ``symbol, moment, regime, p_turbulent``."""

    def compute_prefix_suffix(row: _Row) -> _Row:
        prefixes, suffixes = chain.prefix_suffix_transfers(
            row["transfers"].reshape(-1, len(chain.IDENTITY_TRANSFER)).T
        )
        return {"surroundings": np.vstack([prefixes, suffixes]).T.tolist()}

    def smooth_block(row: _Row) -> _Row:
        return {
            "p_turbulent": chain.turbulence_probabilities(
                row["observations"], row["model"], *np.split(row["surroundings"], 2)
            )
        }

    transfers = _block_transfers(blocks, models, lambda row: row["model"][None])
    by_symbol = _map_rows(
        transfers,
        compute_prefix_suffix,
        "symbol string, surroundings array<array<double>>",
    ).join(models, "symbol")
    by_block = by_symbol.select(
        "symbol", "model", F.posexplode("surroundings").alias("block", "surroundings")
    )
    schema = "symbol string, moment array<timestamp_ntz>, p_turbulent array<double>"
    smoothed = _map_rows(
        SizedLookup(by_block, ["symbol", "block"]).join(blocks), smooth_block, schema
    )
    candles = smoothed.select("symbol", F.inline(F.arrays_zip("moment", "p_turbulent")))
    regime = F.when(F.col("p_turbulent") > 0.5, "turbulent").otherwise("calm")
    return candles.select("symbol", "moment", regime.alias("regime"), "p_turbulent")
