"""Column expressions for text lines, regular expressions and file names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# File systems allow 255 bytes per name; this leaves room for suffixes and checksum files.
_MAX_NAME_LENGTH = 240

# Suffixes that make Spark treat a file as compressed or partially copied.
_RESERVED_SUFFIX_PATTERN = (
    r"\.(?=(?i:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd|_COPYING_)\z)"
)
# Fast path: almost all names match this pattern and need no escaping.
_SAFE_NAME_PATTERN = rf"\A(?!_)[\w-]++(?:(?!{_RESERVED_SUFFIX_PATTERN})\.[\w-]*+)?\z"


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or only spaces and tabs. The first comparison short-circuits for most lines."""
    return (line < "!") & (F.btrim(line, F.lit(" \t")) == "")


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of ``text`` matches a Java regular expression; ``rlike`` alone accepts partial matches."""
    has_unclosed_quote = r"\Q" in re.sub(
        r"\\Q.*?\\E|\\[^Q]", "", pattern, flags=re.DOTALL
    )
    terminator = r"\E" if has_unclosed_quote else ""
    if "#" in pattern:
        # Terminate a trailing (?x) comment. This is a no-op if there is none.
        terminator += "(?x)\n"
    return text.rlike(rf"\A(?:{pattern}{terminator})\z")


def _escape_unsafe_chars(url_encoded: Column) -> Column:
    for pattern, replacement in [
        (r"\+", "%20"),
        (r"\*", "%2A"),
        (r"\A_", "%5F"),
        (r"\A\.", "%2E"),
        (_RESERVED_SUFFIX_PATTERN, "%2E"),
    ]:
        url_encoded = F.regexp_replace(url_encoded, pattern, replacement)
    return url_encoded


def escape_file_name(name: Column) -> Column:
    """Percent-encode a string into a portable file name that Spark does not treat as hidden or compressed.

    Distinct inputs produce distinct names. If the ASCII encoding is too long, non-ASCII characters are left unescaped.
    If that is still too long, the name is truncated and a hash is appended.
    """
    ascii_name = _escape_unsafe_chars(F.url_encode(name))
    unicode_name = F.url_decode(F.regexp_replace(ascii_name, "%(?=[0-7])", "%25"))
    return (
        F.when(
            (F.octet_length(name) <= _MAX_NAME_LENGTH) & name.rlike(_SAFE_NAME_PATTERN),
            name,
        )
        .when(name == "", "~")
        .when(F.length(ascii_name) <= _MAX_NAME_LENGTH, ascii_name)
        .when(F.octet_length(unicode_name) <= _MAX_NAME_LENGTH, unicode_name)
        .otherwise(
            F.concat(
                ascii_name.substr(1, _MAX_NAME_LENGTH - 65),
                F.lit("~"),
                F.sha2(name, 256),
            )
        )
    )


def unescape_file_name(name: Column) -> Column:
    """Decode a percent-encoded name from :func:`escape_file_name` or from a URI path."""
    decoded = F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return (
        F.when(name.contains("%"), F.coalesce(decoded, name))
        .when(name == "~", "")
        .otherwise(name)
    )
