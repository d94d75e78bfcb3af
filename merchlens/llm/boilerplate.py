"""Site boilerplate: lines that a large part of a host's pages carry.

DataFrame functions only. Pages are cut into lines at block tags and line
breaks, tags are dropped, and each line is hashed. The share of a line is the
number of the host's further pages with it over all pages of the host, as if the
host had a few more pages without it. That matters for small hosts only, where a
copied article would otherwise pass for a menu. Lines above `max_ratio` go, with
all their copies; everything else stays in its order.

Only the few frequent lines are joined back: at a ratio of 0.1, a host has at
most ten times as many as its average page has lines, whatever its size.
Pages are counted by line after the duplicates within a page are gone, with
partial sums before the shuffle, so a line of the largest host costs one row
per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchlens.llm.corpus import read, staged

# Each pattern begins with one fixed character or class, which lets the matcher pass over all other text quickly.
UNSEEN = r"(?is)<(?:(script|style|head)\b.*?</\1\s*>|!--.*?-->)"
BREAKS = r"(?i)</?(?:p|br|li|ul|ol|div|nav|article|section|header|footer|main|aside|table|tr|h[1-6]|body|html|pre|blockquote)\b[^>]*>"
#: White space within a line that is more than one space, or one that is no space.
WIDE = r"[\x20\x09\x0B-\x0D](?:[\x20\x09\x0B-\x0D]+|(?<!\x20))"
#: Character references that matter for reading; the ampersand comes last.
REFERENCES = {"&nbsp;": " ", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'", "&amp;": "&"}


def page_lines(pages: DataFrame) -> DataFrame:
    """(row, page_id, host, lines) of each page. The host is the lower-case
    name in the URL, null if there is none; a null page has no line."""
    host = F.lower(F.nullif(F.regexp_extract("url", r"^\w+://(?:[^/@?#]*@)?([^/:?#]+)", 1), F.lit("")))
    text = F.regexp_replace(F.regexp_replace(F.coalesce("html", F.lit("")), UNSEEN, "\n"), BREAKS, "\n")
    text = F.regexp_replace(text, "<[^>]*>", "")
    for reference, character in REFERENCES.items():
        text = F.replace(text, F.lit(reference), F.lit(character))
    text = F.regexp_replace(text, WIDE, " ")
    tidy = F.transform(F.split(text, "\n"), lambda line: F.trim(line))
    return pages.select("page_id", host.alias("host"), F.filter(tidy, lambda line: line != "").alias("lines"))


def drop_site_lines(pages: DataFrame, max_ratio: float = 0.1, more_pages: int = 8) -> DataFrame:
    """Pages of (page_id, url, html) without the boilerplate of their host.

    Returns page_id, host, host_pages, n_lines, n_dropped and the text that is
    left, one row per row. A line goes if the number of pages that have it, less
    one, is more than `max_ratio` of the host's pages and `more_pages` together: on
    a host of three to eleven pages, that takes three of them. Hosts of one or two
    pages keep their text. Pages without a host form a group of their own. An empty page
    keeps an empty text. Repeated rows count as pages of their own. Other
    columns are ignored.
    """
    cut = staged(page_lines(pages).withColumn("row", F.monotonically_increasing_id()), "site-lines")
    totals = cut.groupBy("host").agg(F.count("*").alias("host_pages"))
    seen = (cut.select("host", F.explode(F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))).alias("line"))
            .groupBy("host", "line").agg(F.count("*").alias("pages")).where(F.col("pages") > 1))
    host = totals.select(F.col("host").alias("of_host"), "host_pages")
    same = F.col("host").eqNullSafe(F.col("of_host"))
    frequent = (seen.join(host, same).where(F.col("pages") - 1 > (F.col("host_pages") + more_pages) * max_ratio)
                .groupBy("host").agg(F.collect_set("line").alias("common")))
    # Stored, the table of hosts is known to be small, and pages aren't moved to join it.
    known = staged(totals.join(frequent.withColumnRenamed("host", "of_host"), same, "left").select(
        F.col("host").alias("of_host"), "host_pages", F.coalesce("common", F.array().cast("array<bigint>")).alias("common")), "site-common")
    kept = F.filter("lines", lambda line: ~F.array_contains("common", F.xxhash64(line)))
    return (cut.join(known, same).select("page_id", "host", "host_pages", F.size("lines").alias("n_lines"), kept.alias("kept"))
            .select("page_id", "host", "host_pages", F.col("n_lines").cast("long").alias("n_lines"),
                    (F.col("n_lines") - F.size("kept")).cast("long").alias("n_dropped"),
                    F.array_join("kept", "\n").alias("text")))


def pages_without_site_lines(spark: SparkSession, base: str) -> DataFrame:
    """All web pages without the lines that their host repeats."""
    return drop_site_lines(read(spark, base, "pages"))
