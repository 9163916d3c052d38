"""Screen positions (``spm``): dotted ``page.module.item`` paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def spm_segment(spm: Column, index: int) -> Column:
    """Segment ``index`` (from 0) of a dotted path.

    The path is cut at every '.', keeping empty segments (``'a.b.'`` has the
    item ``''``).  A segment past the last one is NULL, as is every segment of
    a NULL path.  ``get`` is used instead of ``[]`` because it returns NULL
    rather than raising under ANSI mode.
    """
    return F.get(F.split(spm, r"\.", -1), index)


def spm_page(spm: Column) -> Column:
    """Text before the first '.', or the whole value if it has none."""
    return spm_segment(spm, 0)


def split_spm(spm: Column) -> list[Column]:
    """Page, module and item columns of a path."""
    return [
        spm_segment(spm, 0).alias("page"),
        spm_segment(spm, 1).alias("module"),
        spm_segment(spm, 2).alias("item"),
    ]
