"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spark_ledger.session import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for every node of ``links`` (a, b: long).

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest neighbour it has. Each pass is an aggregate and a join, so no
    node's neighbours are gathered, and passes grow with the logarithm of the longest path. Each
    pass ends in a checkpoint in shared storage. Links with a null end are left out.
    """
    work_root(links.sparkSession)
    larger, smaller = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    stars = links.filter("a <> b").select(larger, smaller).distinct().checkpoint()
    seen = None
    while seen != (seen := _fingerprint(stars)):
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        stars = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = stars.groupBy("u").agg(F.min("v").alias("m"))
        moved = stars.join(least, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = moved.union(least).distinct().checkpoint()
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)


def _fingerprint(stars: DataFrame) -> tuple:
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
