"""Object keys from storage notifications."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_object_key(key: Column) -> Column:
    """Percent-decode an object key the way a path unquote does.

    Every ``%XX`` escape (hex digits of either case) becomes a byte and the
    bytes are read as UTF-8.  '+' stays '+' (it is not a space in a path), and
    a '%' not followed by two hex digits is kept as it is.  Spark's
    ``url_decode`` turns '+' into a space and rejects bad escapes, so both are
    first protected by escaping them (``%25`` and ``%2B``).
    """
    protected = F.regexp_replace(key, r"%(?![0-9A-Fa-f]{2})", "%25")
    protected = F.regexp_replace(protected, r"\+", "%2B")
    return F.try_url_decode(protected)


def is_staging_key(key: Column, marker: str = "hive") -> Column:
    """True for keys of engine staging files, checked on the raw key text."""
    return key.contains(marker)
