"""Removal of boilerplate lines: menus, notices and banners that a site repeats on its pages.

A line is boilerplate on a site if more than a given share of the site's pages have it. The
same line can be ordinary text elsewhere, so every site is judged by its own pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.shared import documents, free_name, stored

MAX_RATIO = 0.1
MIN_PAGES = 5


def site_boilerplate(pages: DataFrame, site: str, text: str, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Each site's boilerplate: ``site``, ``lines`` (hashes of its lines, sorted).

    A site has at most (mean lines per page / ``max_ratio``) such lines. Copies of a page, with
    the same text on the same site, count as one page: else the lines of a page that was
    crawled many times would look like boilerplate. Blank lines are never boilerplate, nor are
    lines on fewer than ``min_pages`` pages. Pages without a site are a site of their own.
    """
    distinct = pages.select(F.col(site).alias("site"), F.xxhash64(text).alias("page"), F.col(text).alias("text"))
    lines = distinct.select("site", "page", F.explode(F.array_distinct(F.split("text", "\n"))).alias("line")).filter(
        F.trim("line") != ""
    )
    # Counting distinct pages in two steps lets both aggregate before they shuffle.
    counts = (
        lines.select("site", "page", F.xxhash64("line").alias("line"))
        .distinct()
        .groupBy("site", "line")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_pages)
    )
    totals = distinct.select("site", "page").distinct().groupBy("site").agg(F.count("*").alias("pages"))
    common = counts.alias("c").join(totals.alias("t"), F.col("c.site").eqNullSafe(F.col("t.site")))
    return (
        common.filter(F.col("n") > max_ratio * F.col("pages"))
        .groupBy("c.site")
        .agg(F.sort_array(F.collect_set("line")).alias("lines"))
    )


def drop_site_boilerplate(
    docs: DataFrame, site: str = "source", text: str = "text", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """All rows, with boilerplate lines taken out of ``text`` and the number taken in ``n_dropped``.

    A page that consists of nothing else stays with an empty text. Null and empty texts stay as they are.
    A column ``n_chars`` is set to the new length; all other columns are untouched. Lines are
    compared by a 64-bit hash within their site.
    """
    boilerplate = stored(site_boilerplate(docs, site, text, max_ratio, min_pages), "boilerplate")
    drop, kept, of = (free_name(docs, x) for x in ("site_lines", "kept_lines", "of_site"))
    lines = F.split(text, "\n")
    kept_lines = F.filter(lines, lambda x: ~F.array_contains(F.col(drop), F.xxhash64(x)))
    changed = F.size(kept) < F.size(lines)
    # Without boilerplate on the site there is nothing to split.
    joined = docs.join(
        boilerplate.select(F.col("site").alias(of), F.col("lines").alias(drop)), F.col(site).eqNullSafe(F.col(of)), "left"
    ).withColumn(kept, F.when(F.col(drop).isNotNull(), kept_lines))
    new_text = F.when(changed, F.array_join(kept, "\n")).otherwise(F.col(text))
    columns = {c: F.col(f"`{c}`") for c in docs.columns} | {text: new_text}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.length(F.array_join(kept, "\n")).cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    dropped = F.when(changed, F.size(lines) - F.size(kept)).otherwise(0)
    return joined.select(*[x.alias(c) for c, x in columns.items()], dropped.alias(free_name(docs, "n_dropped")))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that their source repeats on more than a tenth of its pages."""
    return drop_site_boilerplate(documents(spark, folder))
