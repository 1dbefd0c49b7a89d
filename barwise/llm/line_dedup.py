"""Removal of boilerplate lines by how often a site repeats them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.common import durable, skew_safe_join

#: Largest share of a site's pages that may contain a line, and the fewest pages that make it boilerplate. Lines on two
#: pages stay on any site, or a page and its edited copy would both lose the text they share.
MAX_SHARE, MIN_PAGES = 0.05, 3


def bare(line: Column) -> Column:
    """A line without the ASCII white space around it."""
    return F.btrim(line, F.lit(" \t\r\x0b\x0c"))


def line_key(line: Column) -> Column:
    """A 128-bit digest that stands for a line, white space around it aside."""
    line = bare(line)
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))


def boilerplate_lines(pages: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES, copies_once: bool = False) -> DataFrame:
    """Each site's boilerplate, as (site, keys): digests of the lines on more than `max_share` of its pages.

    Takes `site` and `lines`, an array of strings. Lines on fewer than `min_pages` pages never count. With `copies_once`,
    equal pages of a site count as one, so that a page does not turn into boilerplate by being copied. A site's list is
    bounded by its mean number of lines a page divided by `max_share`.
    """
    once = pages.select("site", F.array_distinct(F.transform("lines", line_key)).alias("keys"))
    once = once.distinct() if copies_once else once
    # The page total is counted as one more line, the null one, so that pages are read and shuffled once.
    seen = once.select("site", F.explode(F.concat(F.array(F.lit(None)), "keys")).alias("key"))
    counts = durable(seen.groupBy("site", "key").agg(F.count("*").alias("n")).filter(F.col("key").isNull() | (F.col("n") >= min_pages)))
    totals = counts.filter("key IS NULL").select("site", F.col("n").alias("total"))
    return (counts.filter("key IS NOT NULL").join(totals, "site").filter(F.col("n") > max_share * F.col("total"))
            .groupBy("site").agg(F.collect_list("key").alias("keys")))


def drop_boilerplate(pages: DataFrame, text: str, site: Column, max_share: float = MAX_SHARE,
                     min_pages: int = MIN_PAGES, copies_once: bool = False) -> DataFrame:
    """`pages` with boilerplate lines removed from the column `text`; other columns stay as they are.

    Adds `n_lines` and `n_dropped`. Lines end at line feeds and are compared without white space around them; blank lines
    stay. A null text stays null with no lines, a null site is a site of its own, and repeated rows all stay.
    """
    rows = pages.select(F.struct("*").alias("row"), F.coalesce(site.cast("string"), F.lit("")).alias("site"),
                        F.split(F.col(text), "\n").alias("lines"))
    found = boilerplate_lines(rows, max_share, min_pages, copies_once)
    joined = skew_safe_join(rows, found, ["site"])
    keep = F.when(F.col("keys").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda x: (bare(x) == "") | ~F.array_contains(F.col("keys"), line_key(x))))
    out = joined.select("row", "lines", keep.alias("kept"))
    names = [c for c in pages.columns if c not in ("n_lines", "n_dropped")]
    return out.select(*[F.array_join("kept", "\n").alias(c) if c == text else F.col("row")[c].alias(c) for c in names],
                      F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"),
                      F.coalesce(F.size("lines") - F.size("kept"), F.lit(0)).alias("n_dropped"))


def visible_text(html: Column) -> Column:
    """The text of a web page, one line for each block of it."""
    hidden = r"(?is)<!--.*?-->|<(script|style|head)\b.*?</\1\s*>"
    blocks = r"(?i)</?(?:p|div|br|li|ul|ol|nav|article|section|header|footer|table|tr|h[1-6]|body|html)\b[^>]*>\s*"
    text = F.regexp_replace(F.regexp_replace(html, hidden, ""), blocks, "\n")
    return F.trim(F.regexp_replace(F.regexp_replace(text, r"<[^>]*>", ""), r"\n{2,}", "\n"))


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page's text without the lines that its host repeats on many pages."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", visible_text(F.col("html")).alias("text"))
    return drop_boilerplate(pages, "text", F.lower(F.regexp_extract("url", "^[^/]*//([^/?#]*)", 1)))
