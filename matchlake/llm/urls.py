"""Extract the host and site section from URLs. Malformed URLs return null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)[^/?#]*(?:/([^/?#]*)/)?"


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host, without user info or port."""
    return F.nullif(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), F.lit(""))


def extract_section(url: Column | str) -> Column:
    """Return the first directory in the URL path, or null for a top-level page."""
    return F.nullif(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))
