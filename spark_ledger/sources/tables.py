"""Reading the raw tables of a data folder, and shaping wide rows for comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_ledger.session import prepare

LEDGER = "budget_ledger"
CATALOG_RESPONSES = "catalog_responses"
LANDING_FILES = "landing_files"
DICTIONARY_FILES = "dictionary_files"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; a missing table raises."""
    prepare(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def as_fields(df: DataFrame, key: str, out_key: str | None = None) -> DataFrame:
    """One row as its key plus an array of the other columns' text in column order."""
    others = [c for c in df.columns if c != key]
    return df.select(
        F.col(key).alias(out_key or key),
        F.array(*[F.col(c).cast("string") for c in others]).alias("fields"),
    )
