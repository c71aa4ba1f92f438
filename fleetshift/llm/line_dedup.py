"""Removal of lines that appear on many sites.

A HyperLogLog sketch per line estimates on how many distinct sites it stands.
Lines whose estimate is too close to the threshold to be sure are counted
exactly.  Of every line that reaches the threshold only the first occurrence
stays.  Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..workspace import cut_lineage

LINE = ["line_a", "line_b"]
SKETCH_BITS = 12


def line_sites(docs: DataFrame, text: str, site: str, doc: str) -> DataFrame:
    """One row per line that is not blank: its document, place, 128-bit hash and site hash."""
    lines = docs.select(F.col(doc).alias("doc"), F.xxhash64(text).alias("version"),
                        F.xxhash64(site).alias("site"),
                        F.posexplode(F.split(text, "\n")).alias("place", "line"))
    line = F.trim(F.regexp_replace("line", r"[\t\x0B\f\r]", " "))
    return lines.where(line != "").select(
        "doc", "version", "site", "place",
        F.xxhash64(line).alias("line_a"), F.xxhash64(F.lit("b"), line).alias("line_b"))


def spread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Lines on at least ``min_sites`` distinct sites, each with its first occurrence."""
    error = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)  # three standard errors of the sketch
    estimated = lines.groupBy(*LINE).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
        F.min(F.struct(F.col("doc").isNull(), "doc", "version", "place")).alias("first"))
    possible = cut_lineage(estimated.where(F.col("sites") >= min_sites * (1 - error) - 1))
    sure = F.col("sites") > min_sites * (1 + error) + 1
    near = possible.where(~sure)
    exact = (lines.join(near.select(*LINE), LINE, "left_semi").select(*LINE, "site").distinct()
             .groupBy(*LINE).count().where(F.col("count") >= min_sites).select(*LINE))
    return (possible.where(sure).select(*LINE, "first")
            .unionByName(near.join(exact, LINE, "left_semi").select(*LINE, "first")))


def remove_spread_lines(docs: DataFrame, text: str = "text", site: str = "source",
                        doc: str = "doc_id", min_sites: int = 10) -> DataFrame:
    """Cut lines that stand on ``min_sites`` or more sites, except their first occurrence.

    Returns every document with its columns, the shortened text in place of
    the old one, and ``n_removed_lines``.  Lines are compared without white
    space at their ends; blank lines stay.  The first occurrence is the one in
    the smallest document id, so a text copied to many sites survives once.
    Documents without a site share one site.  A NULL text stays NULL; a text
    whose lines all go becomes empty, and its row stays.  Rows that repeat
    both id and text are treated as one document.
    """
    lines = cut_lineage(line_sites(docs, text, site, doc))
    spread = spread_lines(lines, min_sites)
    here = F.struct(F.col("doc").isNull(), "doc", "version", "place")
    cuts = (lines.join(spread, LINE).where(~here.eqNullSafe(F.col("first")))
            .groupBy(F.col("doc").alias("_doc"), F.col("version").alias("_version"))
            .agg(F.collect_set("place").alias("_cut")))
    docs = docs.drop("n_removed_lines", "_doc", "_version", "_cut")
    joined = docs.join(cuts, docs[doc].eqNullSafe(cuts["_doc"])
                       & (F.xxhash64(docs[text]) == cuts["_version"]), "left")
    kept = F.filter(F.split(text, "\n"),
                    lambda _, i: ~F.array_contains("_cut", i))
    return (joined.withColumn(text, F.when(F.col("_cut").isNull(), F.col(text))
                              .otherwise(F.array_join(kept, "\n")))
            .withColumn("n_removed_lines", F.when(
                F.col("_cut").isNull(), 0).otherwise(F.size("_cut")).cast("long"))
            .select(*docs.columns, "n_removed_lines"))
