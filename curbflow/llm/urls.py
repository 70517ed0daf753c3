"""URL parsing helpers for grouping pages into sites."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, regexp_extract

# Matches an optional scheme and user info, the host (group 1), an optional port, and the first directory (group 2).
_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)(?::[^/?#]*)?(?:/([^/?#]*)/)?"


def extract_host(url: Column) -> Column:
    """Return the lowercase host, or null if there is none. Malformed URLs never raise an error."""
    return nullif(lower(regexp_extract(url, _URL_PATTERN, 1)), lit(""))


def extract_section(url: Column) -> Column:
    """Return the first directory of the URL path, or an empty string for a top-level page."""
    return regexp_extract(url, _URL_PATTERN, 2)
