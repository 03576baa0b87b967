"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_AUTHORITY_PATTERN = (
    r"\A\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Catalyst would otherwise recompute it at each use in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def extract_host(url: Column | str) -> Column:
    """Extract the lowercase host from a URL, without user info or port. Return null if there is no host."""
    return F.nullif(F.lower(F.regexp_extract(url, _AUTHORITY_PATTERN, 1)), F.lit(""))
