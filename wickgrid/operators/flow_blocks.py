"""One iteration of Markov clustering (MCL), computed on whole rows grouped into blocks of neighboring nodes.

Each row holds its node ``i``, column ids ``js`` and transition probabilities ``vs`` in descending order of probability,
and a locality key ``home``. Rows with the same ``home`` share a block, which fetches each successor row once, then sums
and prunes the product terms without shuffling them. ``home`` affects only partitioning, never a row's values.

A row has converged (``is_settled``) once an iteration leaves it exactly unchanged and all its successor rows equal it.
Those rows point only to each other and repeat the same arithmetic, so none of them can change again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from wickgrid import tuning
from wickgrid.operators.parcels import pack_runs, packed_type, unpack_runs

# Each task should sort its blocks' fetched rows without spilling; they hold up to ``max_cells`` times the blocks' cells.
_BLOCKS_PER_TASK = 16


def spread(rows: DataFrame, n_cells: int, key: str) -> DataFrame:
    """Repartition by ``key`` so that each task handles a bounded part of a flow matrix with ``n_cells`` cells.

    The session's shuffle partition count is sized for the input, which is far smaller than the data fetched to square it.
    """
    n_blocks = n_cells // tuning.FLOW_BLOCK_CELLS.of(rows) + 1
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(n_blocks // _BLOCKS_PER_TASK + 1, min(n_blocks, n_cores)), key
    )


def to_flow_rows(cells: DataFrame) -> DataFrame:
    """Collect ``i, j, v, change`` cells into normalized rows, each with its maximum ``change``. Rows must be short.

    ``home`` is a weighted MinHash of the row, so rows with similar neighbors tend to be co-located.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64("j"), 12) + 0.5) / 2.0**52
    rows = cells.groupBy("i").agg(
        F.collect_list(F.struct("j", "v")).alias("cells"),
        F.sum("v").alias("total"),
        F.max_by(F.hash("j"), F.col("v") / -F.log(uniform)).alias("home"),
        F.max("change").alias("change"),
    )

    def to_sortable_cell(cell):
        prob = cell["v"] / F.col("total")
        return F.struct(
            (-prob).cast("float").alias("rank"), cell["j"].alias("j"), prob.alias("v")
        )

    rows = rows.withColumn(
        "cells", F.sort_array(F.transform("cells", to_sortable_cell))
    )
    return rows.selectExpr(
        "i", "cells.j AS js", "cells.v AS vs", "home", "change", "false AS is_settled"
    )


def expand_and_inflate_rows(
    rows: DataFrame, n_cells: int, inflation: float, max_cells: int, min_ratio: float
) -> DataFrame:
    """Expand, inflate and prune the rows. The second hop of the expansion uses only a row's top ``max_cells`` cells."""
    oversized_homes = _find_oversized_homes(rows)
    requesters = _assign_blocks(rows, oversized_homes, n_cells).select(
        "i", "js", F.col("block").alias("wanted_by")
    )
    dependencies = (
        spread(requesters, n_cells, "wanted_by")
        .select(_explode_self_and_targets(), "wanted_by")
        .distinct()
    )
    requests = (
        spread(dependencies, n_cells, "i")
        .groupBy("i")
        .agg(F.collect_list("wanted_by").alias("wanted_by"))
    )
    requested = _assign_blocks(
        spread(rows, n_cells, "i"), oversized_homes, n_cells
    ).join(requests.hint("merge"), "i")

    node_type = to_arrow_type(rows.schema["i"].dataType)
    payloads = requested.drop("change", "is_settled").mapInArrow(
        lambda batches: _build_block_payloads(batches, node_type, max_cells),
        from_arrow_schema(_payload_schema(node_type)),
    )
    blocks = spread(payloads, n_cells, "block").groupBy("block")
    return blocks.applyInArrow(
        lambda block: _expand_and_inflate_block(
            block, node_type, inflation, max_cells, min_ratio
        ),
        rows.schema,
    )


def mark_needed_rows(rows: DataFrame) -> DataFrame:
    """Add ``is_needed`` for rows that later iterations use: unconverged rows and any row reachable from one.

    Two hops find all such rows, because a converged row points only to identical rows.
    """
    one_hop = (
        rows.where("NOT is_settled").select(_explode_self_and_targets()).distinct()
    )
    reachable = (
        rows.join(one_hop.hint("merge"), "i", "semi")
        .select(_explode_self_and_targets())
        .distinct()
    )
    flagged = rows.join(
        reachable.withColumn("is_needed", F.lit(True)).hint("merge"), "i", "left"
    )
    return flagged.fillna({"is_needed": False})


def _explode_self_and_targets() -> Column:
    return F.explode(F.concat("js", F.array("i"))).alias("i")


def _find_oversized_homes(rows: DataFrame) -> DataFrame:
    """Return the ``home`` keys with too many cells for one block, and the ``n_slices`` to split each into."""
    n_slices = F.ceil(F.sum(F.size("js")) / tuning.FLOW_BLOCK_CELLS.of(rows))
    return rows.groupBy("home").agg(n_slices.alias("n_slices")).where("n_slices > 1")


def _assign_blocks(
    rows: DataFrame, oversized_homes: DataFrame, n_cells: int
) -> DataFrame:
    """Assign each row a ``block`` by hashing its ``home``. Oversized keys are salted across several blocks."""
    block_cells = tuning.FLOW_BLOCK_CELLS.of(rows)
    joined = rows.join(F.broadcast(oversized_homes), "home", "left")
    salted_hash = F.hash("home") + F.pmod(
        F.xxhash64("i"), F.coalesce("n_slices", F.lit(1))
    )
    return joined.withColumn(
        "block", F.pmod(salted_hash, F.lit(n_cells // block_cells + 1))
    ).drop("n_slices")


class _FlattenedRows(NamedTuple):
    """Sparse rows in a CSR-like layout: row lengths plus concatenated columns and values."""

    lengths: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def _run_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.cumsum(lengths) - lengths


def _positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, for concatenated runs of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(_run_offsets(lengths), lengths)


def _normalize_rows(row_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
    return values / np.bincount(row_idx, values)[row_idx]


def _argmax_label_per_row(
    row_idx: np.ndarray, cell_labels: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the label with the largest sum of values in each row, in row order."""
    cell_labels, unique_labels = pd.factorize(cell_labels, sort=True)
    pair_idx, unique_pairs = pd.factorize(
        row_idx * len(unique_labels) + cell_labels, sort=True
    )
    row_idx, cell_labels = np.divmod(unique_pairs, len(unique_labels))
    order = np.lexsort((-np.bincount(pair_idx, values), row_idx))
    return unique_labels[cell_labels[order[_run_offsets(np.bincount(row_idx))]]]


def _rows_differ(
    left: _FlattenedRows,
    left_idx: np.ndarray,
    right: _FlattenedRows,
    right_idx: np.ndarray,
) -> np.ndarray:
    """Return whether each pair of left and right rows differs. The comparison is exact and order-sensitive."""
    differs = left.lengths[left_idx] != right.lengths[right_idx]
    n_compared = np.where(differs, 0, left.lengths[left_idx])
    pair_idx = np.repeat(np.arange(len(differs)), n_compared)
    pos = _positions_in_runs(n_compared)
    a = _run_offsets(left.lengths)[left_idx[pair_idx]] + pos
    b = _run_offsets(right.lengths)[right_idx[pair_idx]] + pos
    differs[
        pair_idx[
            (left.columns[a] != right.columns[b]) | (left.values[a] != right.values[b])
        ]
    ] = True
    return differs


def _payload_field_types(node_type: pa.DataType) -> dict[str, pa.DataType]:
    """Return the Arrow types of a payload's per-row fields and its per-cell fields ``j`` and ``v``."""
    row_fields = {
        "i": node_type,
        "home": pa.int32(),
        "length": pa.int32(),
        "is_own": pa.int8(),
    }
    return row_fields | {"j": node_type, "v": pa.float64()}


def _payload_schema(node_type: pa.DataType) -> pa.Schema:
    packed_fields = {
        name: packed_type(value_type)
        for name, value_type in _payload_field_types(node_type).items()
    }
    return pa.schema({"block": pa.int64(), **packed_fields})


def _build_block_payloads(
    batches: Iterable[pa.RecordBatch], node_type: pa.DataType, max_cells: int
) -> Iterator[pa.RecordBatch]:
    """Pack a partition's rows into one payload per requesting block, truncating non-owned rows to ``max_cells``."""
    if not (batches := [batch for batch in batches if batch.num_rows]):
        return
    rows = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
    block_ids = rows["wanted_by"].flatten().to_numpy()
    order = np.argsort(block_ids, kind="stable")
    block_ids = block_ids[order]
    row_idx = rows["wanted_by"].value_parent_indices().to_numpy()[order]
    is_own = rows["block"].to_numpy()[row_idx] == block_ids
    full_lengths = rows["js"].value_lengths().to_numpy()
    lengths = np.where(
        is_own, full_lengths[row_idx], np.minimum(full_lengths[row_idx], max_cells)
    )
    cell_idx = np.repeat(
        _run_offsets(full_lengths)[row_idx], lengths
    ) + _positions_in_runs(lengths)

    unique_blocks, starts = np.unique(block_ids, return_index=True)
    fields = {
        "block": unique_blocks,
        **{name: pack_runs(rows[name].take(row_idx), starts) for name in ("i", "home")},
        "length": pack_runs(pa.array(lengths), starts),
        "is_own": pack_runs(pa.array(is_own.view(np.int8)), starts),
        **{
            name: pack_runs(
                rows[f"{name}s"].flatten().take(cell_idx), _run_offsets(lengths)[starts]
            )
            for name in "jv"
        },
    }
    yield pa.RecordBatch.from_pydict(fields, _payload_schema(node_type))


def _expand_and_inflate_block(
    payloads: pa.Table,
    node_type: pa.DataType,
    inflation: float,
    max_cells: int,
    min_ratio: float,
) -> pa.Table:
    """Compute the next iteration of the rows a block owns, reassigning each to the ``home`` it sends the most flow to."""
    block = {
        name: unpack_runs(payloads[name], value_type)
        for name, value_type in _payload_field_types(node_type).items()
    }
    lengths = block["length"]
    is_own = block["is_own"].view(bool)
    values = block["v"]
    col_idx, nodes = pd.factorize(block["j"], sort=True)
    old_rows = _FlattenedRows(lengths, col_idx, values)

    is_hop1 = np.repeat(is_own, lengths)
    hop1_row = np.repeat(np.arange(is_own.sum()), lengths[is_own])
    hop1_col = col_idx[is_hop1]
    hop1_values = values[is_hop1]
    successors = pd.Index(block["i"]).get_indexer(nodes)[hop1_col]

    is_hop2 = _positions_in_runs(lengths) < max_cells
    hop2_lengths = np.minimum(lengths, max_cells)
    hop2_values = _normalize_rows(
        np.repeat(np.arange(len(lengths)), hop2_lengths), values[is_hop2]
    )
    n_terms = hop2_lengths[successors]
    hop2_idx = np.repeat(
        _run_offsets(hop2_lengths)[successors], n_terms
    ) + _positions_in_runs(n_terms)
    term_keys = np.repeat(hop1_row * len(nodes), n_terms) + col_idx[is_hop2][hop2_idx]

    cell_idx, keys = pd.factorize(
        np.concatenate([hop1_row * len(nodes) + hop1_col, term_keys]), sort=True
    )
    old_probs = np.bincount(cell_idx[: len(successors)], hop1_values, len(keys))
    inflated = (
        np.bincount(
            cell_idx[len(successors) :],
            np.repeat(hop1_values, n_terms) * hop2_values[hop2_idx],
            len(keys),
        )
        ** inflation
    )
    row_idx, col_idx = np.divmod(keys, len(nodes))

    # The sort is stable, so values that tie after rounding stay in node order.
    row_sizes = np.bincount(row_idx)
    top_idx = np.lexsort((-inflated.astype(np.float32), row_idx))[
        _positions_in_runs(row_sizes) < max_cells
    ]
    row_max = np.maximum.reduceat(
        inflated[top_idx], _run_offsets(np.minimum(row_sizes, max_cells))
    )
    top_idx = top_idx[~(inflated[top_idx] < min_ratio * row_max[row_idx[top_idx]])]
    probs = _normalize_rows(row_idx[top_idx], inflated[top_idx])
    offsets = np.r_[0, np.cumsum(np.bincount(row_idx[top_idx]))].astype(np.int32)

    own_idx = np.flatnonzero(is_own)
    new_rows = _FlattenedRows(np.diff(offsets), col_idx[top_idx], probs)
    is_settled = ~_rows_differ(old_rows, own_idx, new_rows, np.arange(len(own_idx)))
    edge_idx = np.flatnonzero(is_settled[hop1_row])
    is_settled[
        hop1_row[
            edge_idx[
                _rows_differ(
                    old_rows,
                    own_idx[hop1_row[edge_idx]],
                    old_rows,
                    successors[edge_idx],
                )
            ]
        ]
    ] = False
    return pa.table(
        {
            "i": pa.array(block["i"][own_idx], node_type),
            "js": pa.ListArray.from_arrays(
                offsets, pa.array(nodes[col_idx[top_idx]], node_type)
            ),
            "vs": pa.ListArray.from_arrays(offsets, probs),
            "home": _argmax_label_per_row(
                hop1_row, block["home"][successors], hop1_values
            ),
            "change": np.maximum.reduceat(
                np.abs(probs - old_probs[top_idx]), offsets[:-1]
            ),
            "is_settled": is_settled,
        }
    )
