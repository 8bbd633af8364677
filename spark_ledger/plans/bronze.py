"""Raw extract to bronze, and the header jobs behind it.

Bronze is the extract with snake-case headers, undated columns first in input order and dated
columns after them sorted by name, every value kept as text. Renaming and reordering are a
projection of the scan, so bronze costs one read and one write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from spark_ledger.operators.schema import measure_columns as discover_measures
from spark_ledger.operators.schema import order_columns, ordered_names, snake_case_headers, snake_case_names
from spark_ledger.session import fresh_path
from spark_ledger.sources.tables import LEDGER, as_fields, read_table


def to_bronze(raw: DataFrame) -> DataFrame:
    """Snake-case headers (failing on collisions) and bronze column order, values untouched."""
    return order_columns(snake_case_headers(raw))


def write_bronze(spark: SparkSession, raw: DataFrame, path: str | None = None) -> DataFrame:
    """Write bronze as an all-text Parquet table and read it back."""
    path = path or fresh_path(spark, "bronze")
    bronze = to_bronze(raw)
    bronze.select(*[F.col(c).cast("string") for c in bronze.columns]).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw extract into bronze; returns key_value and the other values as text."""
    raw = read_table(spark, data_dir, LEDGER)
    return as_fields(write_bronze(spark, raw), "key_value")


def _names_frame(spark: SparkSession, rows, schema: StructType) -> DataFrame:
    # Header lists hold one entry per column of the table: a bounded, schema-sized input.
    return spark.createDataFrame(rows, schema)


def header_snake_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger header with its snake-case name, by position."""
    raw = read_table(spark, data_dir, LEDGER)
    rows = [(i + 1, src, dst) for i, (src, dst) in enumerate(zip(raw.columns, snake_case_names(raw.columns)))]
    schema = StructType(
        [StructField("position", IntegerType()), StructField("source_name", StringType()), StructField("snake_name", StringType())]
    )
    return _names_frame(spark, rows, schema)


def column_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze column order of the snake-cased ledger headers."""
    raw = read_table(spark, data_dir, LEDGER)
    rows = [(i + 1, n) for i, n in enumerate(ordered_names(snake_case_names(raw.columns)))]
    schema = StructType([StructField("position", IntegerType()), StructField("name", StringType())])
    return _names_frame(spark, rows, schema)


def measure_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly measure columns with metric and year under the full and first-token rules."""
    raw = read_table(spark, data_dir, LEDGER)
    lower = [c.lower() for c in raw.columns]
    full = {m.column: m for m in discover_measures(lower, "full")}
    first = {m.column: m for m in discover_measures(lower, "first_token")}
    rows = [(c, full[c].metric, full[c].year, first[c].metric, first[c].year) for c in lower if c in full]
    schema = StructType(
        [
            StructField("column", StringType()),
            StructField("metric_full", StringType()),
            StructField("year_full", IntegerType()),
            StructField("metric_first_token", StringType()),
            StructField("year_first_run", IntegerType()),
        ]
    )
    return _names_frame(spark, rows, schema)
