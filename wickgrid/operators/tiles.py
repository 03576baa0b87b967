"""Block matrix multiplication, for matrices so dense that a cell-level join would produce too many terms.

Spark splits the operands into square tiles and joins them into pairs; NumPy multiplies each pair within its task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickgrid.errors import require_positive
from wickgrid.functions.numbers import floor_div
from wickgrid.operators.joins import salted_product_join
from wickgrid.operators.matrix import Shape

# A fully populated tile with this side length is a single row of about 10 MB.
MAX_BLOCK_SIZE = 512
_CELLS_PER_SLICE = 1 << 18
_VALUES_PER_BATCH = 1 << 17
_INNER_BLOCKS_PER_RUN = 64
_PARTIALS_SCHEMA = "i bigint, j bigint, bk bigint, v double"
_PACKED_PATCHES_SCHEMA = (
    "bi bigint, bj bigint, bk bigint, rows binary, columns binary, values binary"
)


def choose_block_size(left: Shape, right: Shape, groups: int = 1) -> int:
    """Return the block size that splits the smallest dimension into ``groups`` blocks, capped to fit in memory."""
    require_positive(groups=groups)
    return min(max(min(*left, *right) // groups, 1), MAX_BLOCK_SIZE)


def tile_matrix(cells: DataFrame, block_size: int, *keys: str) -> DataFrame:
    """Group cells with unique coordinates into tiles ``bi, bj, cells``; ``cells`` is a sorted array of ``li, lj, v``.

    A tile holds at most ``block_size`` squared cells. Edge tiles are neither padded nor dropped.
    """
    if not 1 <= block_size <= MAX_BLOCK_SIZE:
        raise ValueError(
            f"block_size must be from 1 to {MAX_BLOCK_SIZE}, not {block_size}"
        )
    block_indices = [
        floor_div(F.col(index), block_size).alias(f"b{index}") for index in "ij"
    ]
    local_indices = [
        F.pmod(F.col(index), F.lit(block_size)).cast("int").alias(f"l{index}")
        for index in "ij"
    ]
    return cells.groupBy(*keys, *block_indices).agg(
        F.sort_array(F.collect_list(F.struct(*local_indices, "v"))).alias("cells")
    )


def _join_tiles(
    left: DataFrame,
    right: DataFrame,
    left_value: Column,
    right_value: Column,
    block_size: int,
) -> DataFrame:
    return salted_product_join(
        left.select("bi", F.col("bj").alias("bk"), left_value.alias("left")),
        right.select(F.col("bi").alias("bk"), "bj", right_value.alias("right")),
        ["bk"],
        rows_per_slice=min(max(_CELLS_PER_SLICE // block_size**2, 4), 1_000),
    ).select("bi", "bk", "bj", "left", "right")


def pair_tiles(
    left_tiles: DataFrame, right_tiles: DataFrame, block_size: int
) -> DataFrame:
    """Join each left tile ``bi, bk`` with each right tile ``bk, bj``, returning their cells as ``left`` and ``right``.

    A missing tile is all zeros and contributes nothing, so only existing tiles are replicated.
    """
    return _join_tiles(
        left_tiles, right_tiles, F.col("cells"), F.col("cells"), block_size
    )


def tile_pair_workload(
    left_tiles: DataFrame, right_tiles: DataFrame, block_size: int
) -> DataFrame:
    """Count the cells on each side of every tile pair and the multiplications needed: ``n_left, n_right, n_terms``.

    The join carries only each tile's cell counts per inner index, not the cells themselves.
    """

    def count_cells(inner_field: str) -> Column:
        inner_indices = F.col("cells")[inner_field]
        all_indices = F.sequence(F.lit(0), F.lit(block_size - 1))
        counts = F.transform(
            all_indices,
            lambda index: F.size(inner_indices)
            - F.size(F.array_remove(inner_indices, index)),
        )
        return F.struct(F.size("cells").cast("long").alias("n"), counts.alias("counts"))

    pairs = _join_tiles(
        left_tiles, right_tiles, count_cells("lj"), count_cells("li"), block_size
    )
    n_terms_sql = " + ".join(
        f"`left`.counts[{index}] * `right`.counts[{index}]"
        for index in range(block_size)
    )
    sizes = [F.col("left.n").alias("n_left"), F.col("right.n").alias("n_right")]
    return pairs.select(
        "bi", "bk", "bj", *sizes, F.expr(n_terms_sql).cast("long").alias("n_terms")
    )


class _Patch(NamedTuple):
    """A partial product for result tile ``bi, bj``: dense ``values`` at a subset of its local ``rows`` and ``columns``."""

    bi: int
    bj: int
    bk: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def _densify_tiles(
    tiles: pa.ListArray, outer_field: str, inner_field: str, block_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each tile's populated outer indices and a dense array with one row per index."""
    for tile in tiles:
        outer_indices, inner_indices, values = (
            tile.values.field(name).to_numpy()
            for name in (outer_field, inner_field, "v")
        )
        is_populated = np.bincount(outer_indices) > 0
        dense = np.zeros((is_populated.sum(), block_size))
        dense[is_populated.cumsum()[outer_indices] - 1, inner_indices] = values
        yield np.flatnonzero(is_populated), dense


def _multiply_tile_pairs(
    pairs: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[_Patch]:
    for batch in pairs:
        block_keys = zip(*(batch[name].to_pylist() for name in ("bi", "bj", "bk")))
        left_tiles = _densify_tiles(batch["left"], "li", "lj", block_size)
        right_tiles = _densify_tiles(batch["right"], "lj", "li", block_size)
        for block_key, (rows, left), (columns, right) in zip(
            block_keys, left_tiles, right_tiles
        ):
            yield _Patch(*block_key, rows, columns, left @ right.T)


def _sum_patches(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[_Patch]:
    """Sum consecutive packed patches that belong to the same result tile."""
    records = (record for batch in batches for record in batch.to_pylist())
    for tile_key, patches in groupby(records, itemgetter("bi", "bj")):
        total = np.zeros((block_size, block_size))
        for patch in patches:
            rows = np.frombuffer(patch["rows"], np.intp)
            columns = np.frombuffer(patch["columns"], np.intp)
            total[np.ix_(rows, columns)] += np.frombuffer(patch["values"]).reshape(
                len(rows), len(columns)
            )
        yield _Patch(*tile_key, 0, np.arange(block_size), np.arange(block_size), total)


def _chunk_patches(patches: Iterator[_Patch]) -> Iterator[list[_Patch]]:
    chunk, n_values = [], 0
    for patch in patches:
        chunk.append(patch)
        n_values += patch.values.size
        if n_values >= _VALUES_PER_BATCH:
            yield chunk
            chunk, n_values = [], 0
    if chunk:
        yield chunk


def _pack_patches(patches: Iterator[_Patch]) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_patches(patches):
        records = [
            (*patch[:3], *(array.tobytes() for array in patch[3:])) for patch in chunk
        ]
        yield pa.record_batch(list(zip(*records)), names=_Patch._fields)


def _patches_to_cells(
    patches: Iterator[_Patch], block_size: int
) -> Iterator[pa.RecordBatch]:
    def extract_nonzero_cells(patch: _Patch) -> tuple[np.ndarray, ...]:
        row, column = np.nonzero(patch.values)
        i = patch.bi * block_size + patch.rows[row]
        j = patch.bj * block_size + patch.columns[column]
        return i, j, np.full(len(i), patch.bk), patch.values[row, column]

    for chunk in _chunk_patches(patches):
        yield pa.record_batch(
            list(map(np.concatenate, zip(*map(extract_nonzero_cells, chunk)))),
            names=["i", "j", "bk", "v"],
        )


def tile_products(pairs: DataFrame, block_size: int) -> DataFrame:
    """Multiply every tile pair and return the nonzero partial products of each inner block ``bk`` as ``i, j, bk, v``."""
    return pairs.mapInArrow(
        lambda batches: _patches_to_cells(
            _multiply_tile_pairs(batches, block_size), block_size
        ),
        _PARTIALS_SCHEMA,
    )


def combined_tile_products(pairs: DataFrame, block_size: int) -> DataFrame:
    """Like :func:`tile_products`, but pre-aggregate the partial products across inner blocks and return ``i, j, v``.

    Each product is shuffled as one packed row and summed in NumPy, which is far cheaper than doing so per cell. A task
    sums only a bounded range of inner blocks per tile, so a long inner dimension with a small result stays parallel.
    """
    packed = pairs.mapInArrow(
        lambda batches: _pack_patches(_multiply_tile_pairs(batches, block_size)),
        _PACKED_PATCHES_SCHEMA,
    )
    inner_bucket = floor_div(F.col("bk"), _INNER_BLOCKS_PER_RUN)
    by_tile = packed.repartition("bi", "bj", inner_bucket).sortWithinPartitions(
        "bi", "bj"
    )
    cells = by_tile.mapInArrow(
        lambda batches: _patches_to_cells(
            _sum_patches(batches, block_size), block_size
        ),
        _PARTIALS_SCHEMA,
    )
    return cells.drop("bk")
