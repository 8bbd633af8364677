"""Reading corpus tables, intermediate tables in shared storage, and word expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_ledger.session import fresh_path

#: Words are maximal runs of anything but space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WHITE_SPACE_RUN = "[\\x20\\x09-\\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write the rows to the session's shared folder and read them back.

    Later jobs then start from the written table: nothing is computed twice, and a lost executor
    takes no intermediate result with it.
    """
    path = fresh_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null, empty or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE_RUN), "")


def word_count(text: Column) -> Column:
    """How many words a text has, as a long; 0 for null."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    counted = F.when(trimmed != "", F.size(F.split(trimmed, WHITE_SPACE_RUN)))
    return F.coalesce(counted, F.lit(0)).cast("long")
