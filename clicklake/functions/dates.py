"""Dates and epoch times.

Epochs come in two units: event times in microseconds, logger and envelope
times in milliseconds.  Every conversion here is plain integer arithmetic on
epoch microseconds, so day and hour buckets are UTC whatever the session time
zone is, and no zone rules (or daylight-saving gaps) can move an event.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
_EPOCH = "1970-01-01"


def normalize_folder_date(folder: Column) -> Column:
    """``yyyy/MM/dd`` day folder -> ``yyyy-MM-dd`` partition value."""
    return F.translate(folder, "/", "-")


def micros_to_utc_date(micros: Column) -> Column:
    """UTC calendar date of an epoch-microsecond value, as a ``date``."""
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_add(F.lit(_EPOCH).cast("date"), days)


def micros_to_date_text(micros: Column) -> Column:
    """UTC ``yyyy-MM-dd`` of an epoch-microsecond value."""
    return F.date_format(micros_to_utc_date(micros), "yyyy-MM-dd")


def micros_to_hour_text(micros: Column, separator: str = " ") -> Column:
    """UTC ``yyyy-MM-dd<separator>HH`` of an epoch-microsecond value."""
    hour = F.pmod(F.floor(micros / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")
    return F.concat(micros_to_date_text(micros), F.lit(separator), F.lpad(hour.cast("string"), 2, "0"))


def timestamp_to_date_text(ts: Column) -> Column:
    """UTC ``yyyy-MM-dd`` of a timestamp."""
    return micros_to_date_text(F.unix_micros(ts))


def timestamp_to_hour_text(ts: Column, separator: str = " ") -> Column:
    """UTC ``yyyy-MM-dd<separator>HH`` of a timestamp."""
    return micros_to_hour_text(F.unix_micros(ts), separator)
