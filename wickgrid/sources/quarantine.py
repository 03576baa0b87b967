"""Handle invalid input lines by quarantining them with a rejection reason or failing the job."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickgrid.errors import BadInputError
from wickgrid.sources.scratch import stage


def split_valid_and_rejected(
    parsed_df: DataFrame, value_cols: Sequence[str], location_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split lines on ``reason`` into valid rows (``value_cols``) and rejected rows (``location_cols, reason, line``).

    The input is parsed once and staged. Only rejected rows keep their raw text, so the staged table is much smaller.
    """
    is_rejected = F.col("reason").isNotNull()
    reject_cols = [
        F.when(is_rejected, F.col(name)).alias(name)
        for name in [*location_cols, "line"]
        if name not in value_cols
    ]
    staged_df = stage(parsed_df.select(*value_cols, "reason", *reject_cols))
    valid_df = staged_df.filter(~is_rejected & F.col(value_cols[0]).isNotNull()).select(
        *value_cols
    )
    return valid_df, staged_df.filter(is_rejected).select(
        *location_cols, "reason", "line"
    )


def get_quarantine_path(output_path: str, strict: bool) -> str | None:
    """Return the quarantine path for a job that writes to ``output_path``, or None in strict mode."""
    return None if strict else f"{output_path.rstrip('/')}.quarantine"


def quarantine_or_fail(rejected_df: DataFrame, quarantine_path: str | None) -> None:
    """Write rejected lines to a new ``run`` partition of ``quarantine_path``; without a path, raise if any exist."""
    if quarantine_path is not None:
        rejected_df.write.parquet(f"{quarantine_path}/run={uuid.uuid4()}")
    elif example := rejected_df.first():
        raise BadInputError(f"unusable input, for example {example.asDict()}")
