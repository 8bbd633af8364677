"""Jobs over the data-dictionary files and their comparison with the ledger headers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spark_ledger.operators import dictionary as D
from spark_ledger.session import fresh_path
from spark_ledger.sources.csv import csv_sink, read_text_csv
from spark_ledger.sources.tables import DICTIONARY_FILES, LEDGER, read_table

DICTIONARY_COLUMNS = ("VARIABLE", "TIPO_DATO", "DESCRIPCION")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DICTIONARY_FILES)


def csv_scan_sniffed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of delimiter-unknown dictionary files as their first three fields."""
    body = D.data_lines(_lines(spark, data_dir))
    return body.select(
        "file_name",
        "line_no",
        F.get("fields", F.lit(0)).alias("variable"),
        F.get("fields", F.lit(1)).alias("tipo_dato"),
        F.get("fields", F.lit(2)).alias("descripcion"),
    )


def header_tidy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two light header styles applied to every header field of each dictionary file."""
    hf = D.header_fields(_lines(spark, data_dir))
    src = F.col("source_name")
    return hf.select(
        "file_name",
        "position",
        "source_name",
        F.trim(F.lower(F.replace(src, F.lit(" "), F.lit("_")))).alias("lower_name"),
        F.trim(F.replace(src, F.lit('"'), F.lit(""))).alias("dequoted_name"),
    )


def clean_dictionary(lines: DataFrame) -> DataFrame:
    """Distinct (file, variable, type, description) entries of the dictionary files."""
    named = D.named_columns(lines, DICTIONARY_COLUMNS)
    return named.select("file_name", *DICTIONARY_COLUMNS).distinct()


def dictionary_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned dictionary entries, also written as CSV with a header and no index column."""
    cleaned = clean_dictionary(_lines(spark, data_dir))
    path = fresh_path(spark, "dictionary_csv")
    csv_sink(cleaned, path)
    return read_text_csv(spark, path)


def schema_dictionary_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger headers against documented variables: one row per name in either set."""
    variables = D.data_lines(_lines(spark, data_dir)).select(
        F.upper(F.trim(F.get("fields", F.lit(0)))).alias("name")
    ).where(F.col("name").isNotNull() & (F.col("name") != ""))
    headers = read_table(spark, data_dir, LEDGER).columns
    # One row per ledger column: a schema-sized frame.
    ledger = spark.createDataFrame([(h.upper(),) for h in headers], StructType([StructField("name", StringType())]))
    both = ledger.select("name", F.lit(True).alias("l"), F.lit(False).alias("d")).unionByName(
        variables.select("name", F.lit(False).alias("l"), F.lit(True).alias("d"))
    )
    return both.groupBy("name").agg(F.max("l").alias("in_ledger"), F.max("d").alias("in_dictionary"))
