"""Boilerplate lines of web sites, by the share of a site's pages that hold them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicklake.llm.tables import stored

#: HTML elements whose content is never text, and those that end a line.
HIDDEN = r"(?is)<!--.*?-->|<(script|style|template|noscript)\b.*?</\1\s*>"
BREAKS = r"(?i)</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|title|article|section|nav|header|footer|main|aside|body|head|blockquote|pre)\b[^>]*>"
TAGS = r"<[^>]*>"


def html_lines(html: Column) -> Column:
    """The visible lines of a page, trimmed, without empty ones."""
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(html, HIDDEN, ""), BREAKS, "\n"), TAGS, "")
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def host(url: Column) -> Column:
    """Lower-case host of a URL, without user and port; missing when it has none."""
    found = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(found != "", found)


def drop_site_boilerplate(pages: DataFrame, max_share: float = 0.1, min_pages: int = 3) -> DataFrame:
    """Pages (page_id, url, html) as text without their site's boilerplate lines.

    A line goes from all pages of a host when over ``max_share`` of the host's
    pages hold it.  ``min_pages`` must hold it too, which only tells a repeat
    from a line of one page or its copy.  A line counts once a page.  Pages without a host are never compared
    and keep all lines; missing and empty pages have an empty text.

    As each page has few lines, few lines can pass a share of the pages: the list
    per host stays as short as its pages over ``max_share``, however many they are.
    """
    lines = pages.select("page_id", host(pages["url"]).alias("host"), F.coalesce(html_lines(pages["html"].cast("string")), F.array().cast("array<string>")).alias("lines"))
    marks = lines.where("host IS NOT NULL").select("host", F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line))).alias("marks"))
    # A mark of 0 on every page gives the host's total from the same count.
    counts = marks.select("host", F.explode(F.concat(F.array(F.lit(0).cast("long")), F.col("marks"))).alias("mark")).groupBy("host", "mark").agg(F.count("*").alias("n"))
    counts = stored(counts.where((F.col("mark") == 0) | (F.col("n") >= min_pages)), "site-lines")
    pages_of = counts.where("mark = 0").select("host", F.col("n").alias("n_pages"))
    common = (
        counts.where(F.col("mark") != 0).join(pages_of, "host")
        .where(F.col("n") > max_share * F.col("n_pages"))
        .groupBy("host").agg(F.collect_list("mark").alias("common"))
    )
    seen = F.coalesce(F.col("common"), F.array().cast("array<long>"))
    kept = F.filter("lines", lambda line: ~F.array_contains(seen, F.xxhash64(line)))
    return lines.join(common, "host", "left").select(
        "page_id", "host", F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size(kept)).cast("long").alias("n_dropped"), F.array_join(kept, "\n").alias("text")
    )
