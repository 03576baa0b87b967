"""Pack runs of values into single fields, using a layout that compresses well in a shuffle.

Numeric values use a lossless byte-stream-split encoding: all first bytes, then all second bytes, and so on. The high
bytes of indices and normalized weights vary little, so their byte planes compress very well. Other types use lists.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def _is_number(value_type: pa.DataType) -> bool:
    return pa.types.is_integer(value_type) or pa.types.is_floating(value_type)


def packed_type(value_type: pa.DataType) -> pa.DataType:
    """Return the Arrow type that :func:`pack_runs` produces for ``value_type``."""
    return pa.binary() if _is_number(value_type) else pa.list_(value_type)


def pack_runs(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Pack each run of values into one field. ``offsets`` holds the start index of each run and must begin with 0."""
    if not _is_number(values.type):
        return pa.ListArray.from_arrays(
            np.r_[offsets, len(values)].astype(np.int32), values
        )
    value_bytes = values.to_numpy().view(np.uint8).reshape(len(values), -1)
    return pa.array(
        [run.T.tobytes() for run in np.split(value_bytes, offsets[1:])], pa.binary()
    )


def unpack_runs(fields: pa.ChunkedArray, value_type: pa.DataType) -> np.ndarray:
    """Decode packed runs and concatenate their values into one array."""
    if not _is_number(value_type):
        return fields.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    byte_planes = [
        np.frombuffer(field, np.uint8).reshape(value_type.byte_width, -1)
        for field in fields.to_pylist()
    ]
    return np.hstack(byte_planes).T.ravel().view(value_type.to_pandas_dtype())
