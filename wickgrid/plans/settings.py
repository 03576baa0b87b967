"""Validation of job settings that can only be checked on the JVM, run before any data is read."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from wickgrid.operators.trades import unquote_pattern

# Maximum number of rows in a job settings table, since each job builds its own Spark plan.
MAX_JOBS = 100_000


def _validate_setting(
    spark: SparkSession, expression: str, setting: str, error_message: str
) -> None:
    try:
        spark.sql(
            f"SELECT {expression} FROM VALUES ('', 0D) AS probe(text, number)",
            {"setting": setting},
        ).collect()
    except PySparkException as error:
        raise ValueError(f"{error_message}: {setting!r}") from error


def validate_symbol_pattern(spark: SparkSession, pattern: str | None) -> None:
    """Raise ``ValueError`` unless the unquoted symbol pattern is a valid Java regular expression."""
    _validate_setting(
        spark,
        "regexp_like(text, :setting)",
        unquote_pattern(pattern or ""),
        "invalid symbol pattern",
    )


def validate_float_format(spark: SparkSession, float_format: str) -> None:
    """Raise ``ValueError`` unless ``float_format`` is a valid Java format string for a double."""
    _validate_setting(
        spark, "format_string(:setting, number)", float_format, "invalid number format"
    )
