"""A training mix whose source weights change over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spark_ledger.llm.common import read_table, stored, word_count
from spark_ledger.llm.order import running_totals, square_root_cells

#: Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
#: Change of a source's weight over the training, repeating like the weights: at -0.5 it falls
#: from 1.5 to 0.5 times its mean, at 0.5 it rises likewise.
WEIGHT_TRENDS = (-0.5, 0.0, 0.5)
#: Words of the mix per word of the input, and the most often that a document may be read.
MIX_SHARE = 1.5
MOST_PASSES = 2


def source_targets(rows: DataFrame, share: float = MIX_SHARE) -> DataFrame:
    """Each source's size, word target and weight trend.

    ``rows`` has ``source`` and ``size``. The targets are the sources' weighted parts of ``share``
    times all words. A target ends at ``MOST_PASSES`` times its source's size; the excess goes to
    the others by weight. With sources in the order in which they reach that bound, the common
    level per unit of weight is the largest that any of them sees.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    pick = lambda values: F.get(F.lit(list(values)), (F.row_number().over(every) - 1) % len(values))
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source",
        "source_size",
        pick(SOURCE_WEIGHTS).alias("weight"),
        pick(WEIGHT_TRENDS).alias("trend"),
        (F.col("source_size") * float(MOST_PASSES)).alias("bound"),
    )
    filled = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    demand = F.sum("source_size").over(whole) * share
    bounded = F.coalesce(F.sum("bound").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumn("level", (demand - bounded) / open_weight)
        .withColumn("level", F.max("level").over(whole))
        .select("source", "source_size", "trend", F.least("bound", F.col("weight") * F.col("level")).alias("target"))
    )


def position_of(demand: Column, trend: Column) -> Column:
    """The moment in training, 0 to 1, by which a source has asked for this part of its target.

    The weight 1 + trend * (2t - 1) integrates to t + trend * (t^2 - t); this is its inverse.
    """
    return 2 * demand / ((1 - trend) + F.sqrt((1 - trend) * (1 - trend) + 4 * trend * demand))


def training_positions(rows: DataFrame) -> DataFrame:
    """Add to each row its source's ``source_size`` and ``target``, and ``positions`` in training.

    ``rows`` has ``source`` (null is a source of its own), ``size`` in words, and ``tie`` (long),
    which sets the order within a source. One read of a source follows another until its target is
    met: a read of a row counts if its middle lies before the target, so a source ends within half
    a row of it. ``positions`` holds a moment for each read; it is empty for rows left out.
    """
    n_cells = square_root_cells(rows.count())
    targets = source_targets(rows).withColumn("source_key", F.struct(F.col("source").isNull(), F.coalesce("source", F.lit(""))))
    keyed = rows.withColumns(
        {
            "source_key": F.struct(F.col("source").isNull(), F.coalesce("source", F.lit(""))),
            "cell": F.pmod(F.xxhash64("tie", F.lit("cell")), F.lit(n_cells)),
        }
    )
    placed = running_totals(keyed, ["source_key"], ["cell"], ["tie"], {"before": "size"})
    placed = placed.join(targets.drop("source"), "source_key")
    middle = [F.col("before") + F.col("size") / 2 + i * F.col("source_size") for i in range(MOST_PASSES)]
    moments = [F.when(m < F.col("target"), position_of(m / F.col("target"), F.col("trend"))) for m in middle]
    return placed.withColumn("positions", F.array_compact(F.array(*moments))).drop("source_key", "cell", "before", "trend")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The documents in training order; one that is read twice appears twice.

    All columns stay as they are. Documents without words take no part in the word counts; they
    stay where their source has a target.
    """
    rows = docs.select(
        F.struct("*").alias("document"), "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id").alias("tie")
    )
    reads = training_positions(rows).select("document", "tie", F.explode("positions").alias("position"))
    return reads.orderBy("position", "tie").select("document.*")


def training_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, and when, in order of first use."""
    rows = read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id").alias("tie")
    )
    return (
        training_positions(stored(rows, "document-sizes"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * F.size("positions")).alias("taken"),
            "positions",
        )
        .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
    )
