"""Shards of near-equal bytes, cut from sampled key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_ledger.llm.common import read_table, stored
from spark_ledger.llm.order import range_of, running_totals, weighted_splitters

#: Ranges per shard: enough for even tasks, few enough for one small table of range sums.
RANGES_PER_SHARD = 32
#: A range with more rows than this is subdivided whatever the average is.
MOST_ROWS = 1_000_000


def shard_by_bytes(rows: DataFrame, n_shards: int, most_rows: int = MOST_ROWS) -> DataFrame:
    """Add ``shard`` (0 to ``n_shards`` - 1) and ``slot`` (0, 1, ... in each shard) to the rows.

    ``rows`` has ``key`` and ``tie`` (long, not null) and ``size`` (long, above 0). Size-weighted
    samples of the keys give splitters, rows are partitioned by range, and ranges with over twice
    the average rows are subdivided by ``tie``. Shard borders then lie at equal shares of the total
    size in that order, so shards differ by about one row's size. Rows with equal ``key`` and
    ``tie`` are placed next to each other in any order. No rows: no shards.
    """
    rows = stored(rows, "shard-rows")
    n_ranges = n_shards * RANGES_PER_SHARD
    splitters = weighted_splitters(rows, "key", "size", n_ranges)
    ranged = rows.withColumn("range", range_of(F.col("key"), splitters))
    found = {r["range"]: r for r in ranged.groupBy("range").agg(F.count("*").alias("n"), F.sum("size").alias("bytes")).collect()}
    n_rows, total = sum(r["n"] for r in found.values()), sum(r["bytes"] for r in found.values())
    most = max(1, min(most_rows, 2 * n_rows // n_ranges))
    parts = [-(-found[i]["n"] // most) if i in found else 1 for i in range(len(splitters) + 1)]
    cells = ranged.withColumn(
        "part", F.pmod(F.xxhash64("tie", F.lit("part")), F.get(F.lit(parts), F.col("range")).cast("long"))
    ).withColumn("one", F.lit(1))
    placed = running_totals(
        cells, [], ["range", "part"], ["key", "tie"], {"bytes_before": "size", "rows_before": "one"}
    )
    middle = 2 * F.col("bytes_before") + F.col("size")
    placed = placed.withColumn("shard", F.floor(middle * n_shards / F.lit(2 * max(total, 1))).cast("int"))
    placed = stored(placed.drop("range", "part", "one", "bytes_before"), "shard-placed")
    first = placed.groupBy("shard").agg(F.min("rows_before").alias("first_row"))
    return placed.join(F.broadcast(first), "shard").withColumn("slot", F.col("rows_before") - F.col("first_row")).drop(
        "rows_before", "first_row"
    )


def document_shards(spark: SparkSession, folder: str, n_shards: int = 24) -> DataFrame:
    """Every document's shard and its place there, with shards of near-equal size in bytes.

    Documents are ordered by a hash of their text, then of their id: copies of a text are
    neighbours and share a shard unless a border falls among them. A null text has no bytes.
    """
    binary = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    high = F.xxhash64("text").bitwiseAND(F.lit(-1 << 24))
    low = F.xxhash64("doc_id").bitwiseAND(F.lit((1 << 24) - 1))
    rows = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(binary) + 8).cast("long").alias("size"),
        F.crc32(binary).alias("text_crc32"),
        high.bitwiseOR(low).alias("key"),
        F.xxhash64("doc_id").alias("tie"),
    )
    return shard_by_bytes(rows, n_shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
