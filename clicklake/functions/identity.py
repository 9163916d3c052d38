"""Event identity: the string that names one event, and its MD5 hash."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_identity(device_id: Column, event_type: Column, ts: Column, spm: Column) -> Column:
    """Device id, event type, event timestamp (decimal text) and spm, joined
    with no separator.  ``concat`` is NULL as soon as one part is NULL, so an
    event with a missing part gets no identity instead of a made-up one."""
    return F.concat(device_id, event_type, ts.cast("string"), spm)


def event_unique_id(device_id: Column, event_type: Column, ts: Column, spm: Column) -> Column:
    """32 lower-case hex digits: MD5 of the UTF-8 bytes of :func:`event_identity`."""
    return F.md5(event_identity(device_id, event_type, ts, spm))


def message_unique_id(prefix: str = "") -> Column:
    """:func:`event_unique_id` over the nested fields of a message row."""
    return event_unique_id(
        F.col(f"{prefix}logger.device_id"),
        F.col(f"{prefix}event_type"),
        F.col(f"{prefix}event_common.timestamp"),
        F.col(f"{prefix}event_common.spm"),
    )
