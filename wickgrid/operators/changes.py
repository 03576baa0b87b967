"""Last-write-wins change logs for deal corrections and matrix cell updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickgrid.functions.numbers import is_finite

VERSIONED_CELL_COLUMNS = ("i", "j", "v", "issued", "update_id")


def get_latest_fixes(fixes: DataFrame) -> DataFrame:
    """Return the latest valid fix for each deal as ``deal_id, fix_id, new_price``. A null price cancels the deal."""
    is_valid_amend = (F.col("kind") == "amend") & is_finite("new_price")
    normalized = fixes.withColumn(
        "new_price", F.when(is_valid_amend, F.col("new_price"))
    )
    valid_fixes = normalized.filter(
        (F.col("kind") == "cancel") | F.col("new_price").isNotNull()
    )
    latest = valid_fixes.groupBy("deal_id").agg(
        F.max(F.struct("issued", "fix_id", "new_price")).alias("fix")
    )
    return latest.select("deal_id", "fix.fix_id", "fix.new_price")


def normalize_updates(updates: DataFrame, *keys: str) -> DataFrame:
    """Convert deletes (null values) to 0 and drop updates with non-finite values."""
    filled = updates.withColumn("v", F.coalesce("v", F.lit(0.0)))
    return filled.filter(is_finite("v")).select(*keys, *VERSIONED_CELL_COLUMNS)


def apply_updates(cells: DataFrame, updates: DataFrame, *keys: str) -> DataFrame:
    """Upsert the latest update for each cell, ordered by ``issued`` then ``update_id``, and retain both columns.

    ``cells`` holds cleaned cells or a previous result. Deleted cells remain as zero-valued tombstones, so a
    late-arriving older update cannot restore them. The merge takes a maximum, so it is order-independent and idempotent.
    """
    versions = cells.unionByName(
        normalize_updates(updates, *keys), allowMissingColumns=True
    )
    latest = versions.groupBy(*keys, "i", "j").agg(
        F.max(F.struct("issued", "update_id", "v")).alias("latest")
    )
    return latest.select(
        *keys, "i", "j", "latest.v", "latest.issued", "latest.update_id"
    )
