"""Loading jobs: CSV export round trip and the typed ledger table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spark_ledger.functions import amounts as A
from spark_ledger.operators.clean import split_junk
from spark_ledger.plans.gold import load_ledger
from spark_ledger.session import fresh_path
from spark_ledger.sources.csv import csv_sink, read_text_csv
from spark_ledger.sources.sinks import load_typed_table
from spark_ledger.sources.tables import as_fields
from spark_ledger.spec import LedgerSpec


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger as CSV with a header and read it back with the same conventions."""
    raw, spec = load_ledger(spark, data_dir)
    path = fresh_path(spark, "ledger_csv")
    csv_sink(raw, path)
    back = read_text_csv(spark, path)
    return as_fields(back, spec.key)


def ledger_schema(spec: LedgerSpec) -> StructType:
    """The declared ledger table: descriptors as text and amounts as decimals, in name order."""
    fields = [StructField(c.lower(), StringType()) for c in spec.descriptors]
    fields += [StructField(c.lower(), A.AMOUNT_TYPE) for c in spec.amounts]
    return StructType(sorted(fields, key=lambda f: f.name))


def typed_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger into its declared typed table, junk-amount rows quarantined."""
    raw, spec = load_ledger(spark, data_dir)
    clean, junk = split_junk(raw, spec)
    junk.write.parquet(fresh_path(spark, "quarantine-typed-table"))
    schema = ledger_schema(spec)
    casts = {c.lower(): A.blank_as_null for c in spec.amounts}
    table = load_typed_table(clean, schema, fresh_path(spark, "ledger_typed"), casts)
    names = [f.name for f in schema.fields]
    descriptors = [n for n in names if n in {c.lower() for c in spec.descriptors} and n != "key_value"]
    amounts = [n for n in names if n in {c.lower() for c in spec.amounts}]
    return table.select("key_value", F.array(*[F.col(c) for c in descriptors]).alias("descriptors"), *amounts)
