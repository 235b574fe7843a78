"""Removal of lines that a large share of a host's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import SMALL_ROWS, small_side, stored

#: Copies of a host's line list when both sides of the join are shuffled.
SPREAD = 32
#: A line on more than this share of a host's pages belongs to the site, copies or not.
SITE_WIDE = 0.5
#: Two pages that share this much of their text have a similarity of 0.8 or more.
COPIED = 0.9


def _lines(text: str) -> Column:
    return F.split(text, "\n", -1)


def _line_key(line: Column) -> Column:
    """Lines count as equal without regard to white space around them."""
    return F.xxhash64(F.trim(F.regexp_replace(line, r"[\t\r]", " ")))


def _own_pages(pages: DataFrame, ratio: float, min_pages: int, text_col: str,
               host_col: str) -> tuple[DataFrame, DataFrame]:
    """``(host, lines)``: hashes of the lines of each different text that is no copy; and
    ``(host, line)``: the lines that stand on most of the host's pages, copies included.

    Lines resemble each other if the least or the greatest hash of their three-word shingles
    is equal, which a changed word seldom alters.  A text is a copy if lines with counterparts
    on more than ``ratio`` of the host's pages make up ``COPIED`` of it.
    """
    lines = (pages.where(F.col(host_col).isNotNull())
             .select(F.col(host_col).alias("host"), F.xxhash64(text_col).alias("page"),
                     F.explode(_lines(text_col)).alias("line"))
             .where(F.trim("line") != "")
             .select("host", "page", _line_key(F.col("line")).alias("line"),
                     F.length("line").alias("size"), F.split(F.trim("line"), r"\s+").alias("words"))
             .withColumn("shingles", F.expr("""slice(transform(words, (w, i) ->
                 xxhash64(w, get(words, i + 1), get(words, i + 2))), 1, greatest(1, size(words) - 2))"""))
             .select("host", "page", "line", "size", F.array_min("shingles").alias("least"),
                     F.array_max("shingles").alias("greatest")))
    lines = stored(lines.groupBy("host", "page", "line").agg(
        *[F.min(c).alias(c) for c in ("size", "least", "greatest")]), "page-lines")
    totals = lines.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("n_pages"))
    site_wide = (lines.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
                 .join(totals, "host").where(F.col("n") > max(ratio, SITE_WIDE) * F.col("n_pages"))
                 .select("host", "line"))
    common = stored(
        lines.select("host", "page", F.explode(F.array("least", "greatest")).alias("shingle")).distinct()
        .groupBy("host", "shingle").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
        .join(totals, "host").where(F.col("n") > ratio * F.col("n_pages"))
        .select("host", "shingle"), "common-shingles")
    for end in ("least", "greatest"):
        lines = lines.join(small_side(common.select("host", F.col("shingle").alias(end),
                                                    F.lit(True).alias(f"{end}_common"))), ["host", end], "left")
    shared = F.when(F.coalesce("least_common", "greatest_common"), F.col("size")).otherwise(0)
    own = stored(lines.groupBy("host", "page").agg(
        F.sum("size").alias("size"), F.sum(shared).alias("shared"), F.collect_list("line").alias("lines"))
        .where(F.col("shared") < COPIED * F.col("size")).select("host", "lines"), "own-pages")
    return own, site_wide


def boilerplate_lines(pages: DataFrame, ratio: float = 0.1, min_pages: int = 3,
                      text_col: str = "text", host_col: str = "source") -> DataFrame:
    """``(host, lines)``: hashes of the lines on more than ``ratio`` of a host's pages.

    A line must also be on ``min_pages`` of them, so that the few pages of a tiny host stay
    whole.  Equal texts are one page, and near copies of a text are none: what they share is
    their content, unless it stands on most pages of the host.  A host has at most (mean distinct lines per page) / ``ratio`` such lines.
    """
    known, site_wide = _own_pages(pages, ratio, min_pages, text_col, host_col)
    totals = known.groupBy("host").agg(F.count("*").alias("n_pages"))
    return (known.select("host", F.explode("lines").alias("line"))
            .groupBy("host", "line").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_pages).join(totals, "host")
            .where(F.col("n") > ratio * F.col("n_pages")).select("host", "line").union(site_wide)
            .groupBy("host").agg(F.collect_set("line").alias("lines")))


def drop_boilerplate(pages: DataFrame, ratio: float = 0.1, min_pages: int = 3,
                     text_col: str = "text", host_col: str = "source",
                     counts: bool = False) -> DataFrame:
    """The same rows and columns, with boilerplate lines taken out of the text.

    Blank lines stay; a text may become empty, and a null text stays null.  Pages without a
    host have no site to be compared with and stay as they are.  Copies of a text do not make
    its lines boilerplate.  ``counts`` adds ``n_lines`` and ``n_dropped``.
    """
    found = stored(boilerplate_lines(pages, ratio, min_pages, text_col, host_col)
                   .toDF("__host", "__lines"), "boilerplate")
    held = found.agg(F.sum(F.size("__lines") + 4)).first()[0] or 0
    if held <= SMALL_ROWS:
        joined = pages.join(F.broadcast(found), pages[host_col] == F.col("__host"), "left")
    else:
        copies = found.withColumn("__part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        rows = pages.withColumn("__own", F.pmod(F.xxhash64(text_col), F.lit(SPREAD)).cast("int"))
        joined = rows.join(copies, (rows[host_col] == copies["__host"])
                           & (rows["__own"] == copies["__part"]), "left")
    kept = F.filter(_lines(text_col), lambda line: ~F.array_contains("__lines", _line_key(line))
                    | (F.trim(line) == ""))
    text = F.when(F.col("__lines").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n"))
    result = joined.withColumn("__text", text)
    columns = [F.col("__text").alias(c) if c == text_col else F.col(c) for c in pages.columns]
    if counts:
        size = lambda c: F.when(F.col(c).isNull(), 0).otherwise(F.size(_lines(c))).cast("long")
        gone = F.when(F.col("__lines").isNull(), 0).otherwise(
            F.size(_lines(text_col)) - F.size(kept)).cast("long")
        columns += [size(text_col).alias("n_lines"),
                    F.when(F.col(text_col).isNull(), 0).otherwise(gone).alias("n_dropped")]
    return result.select(*columns)
