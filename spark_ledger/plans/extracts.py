"""From the publisher's CSV files, in any header dialect, to gold, silver or the star schema.

Each path holds files of one dialect. The files are parsed once, into a stored all-text table that
the later steps read; a missing path fails before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_ledger.functions import amounts as A
from spark_ledger.operators.dialects import common_name
from spark_ledger.operators.schema import HeaderCollision
from spark_ledger.plans.audits import audit_tables
from spark_ledger.plans.bronze import write_bronze
from spark_ledger.plans.gold import LONG_MEASURES, build_staged_gold
from spark_ledger.plans.silver import Silver, build_silver
from spark_ledger.plans.star import Star, build_star
from spark_ledger.session import fresh_path, prepare
from spark_ledger.sources.csv import csv_scan_text, read_text_csv
from spark_ledger.spec import LedgerSpec


def read_extracts(spark: SparkSession, paths, reader=read_text_csv) -> DataFrame:
    """The rows of all paths under common column names; a column that a path lacks is NULL there."""
    prepare(spark)
    out = None
    for path in paths:
        rows = reader(spark, path)
        names = [common_name(c) for c in rows.columns]
        if len(set(names)) < len(names):
            raise HeaderCollision(f"{path} has several columns for one common name: {sorted(names)}")
        rows = rows.toDF(*names)
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out


def csv_to_gold(spark: SparkSession, paths) -> tuple[DataFrame, DataFrame]:
    """Staged gold of the files, with not-available tokens as NULL, and the audit of what was stored."""
    rows = read_extracts(spark, paths, csv_scan_text)
    path = fresh_path(spark, "raw")
    rows.toDF(*[c.upper() for c in rows.columns]).write.parquet(path)
    raw = spark.read.parquet(path)
    spec = LedgerSpec.from_columns(raw.columns)
    stages, gold = build_staged_gold(spark, raw, spec)
    report = fresh_path(spark, "gold-audit")
    audit_tables(stages, gold, spec).write.parquet(report)
    return gold.select("super_id", "key_value", "sec_ejec", "anio", *LONG_MEASURES), spark.read.parquet(report)


def csv_to_silver(spark: SparkSession, paths) -> Silver:
    """The silver melt of the files, published only if its keys are unique."""
    return build_silver(spark, write_bronze(spark, read_extracts(spark, paths)))


def csv_to_star(spark: SparkSession, paths) -> Star:
    """Bronze, the four dimensions and the fact of the files."""
    return build_star(spark, write_bronze(spark, read_extracts(spark, paths)))


def delivery_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Publisher ids whose lines differ between two deliveries, and the money moved.

    Lines count as often as they occur. Each is sent as a digest of all its cells, so the comparison
    moves a few bytes a line. Lines without an id are left out.
    """
    spec = LedgerSpec.from_columns(new.columns)

    def lines(delivery: DataFrame, sign: int) -> DataFrame:
        total = lambda m: sum(F.coalesce(A.strict_value(F.col(spec.amount(m, y))), F.lit(0)) for y in spec.years)
        return delivery.where(F.col(spec.key).isNotNull()).select(
            F.col(spec.key).alias("key_value"),
            F.sha2(F.to_json(F.struct(*new.columns)), 256).alias("line"),
            F.lit(sign).alias("n"),
            total("PIM").alias("pim"),
            total("DEVENGADO").alias("devengado"),
        )

    both = lines(old, -1).unionByName(lines(new, 1))
    changed = both.groupBy("key_value", "line").agg(
        F.sum("n").alias("n"), F.any_value("pim").alias("pim"), F.any_value("devengado").alias("devengado")
    ).where("n <> 0")
    times = F.col("n").cast("decimal(12,0)")
    return changed.groupBy("key_value").agg(
        F.sum(F.greatest("n", F.lit(0))).alias("lines_added"),
        F.sum(F.greatest(-F.col("n"), F.lit(0))).alias("lines_removed"),
        F.sum(times * F.col("pim")).cast(A.TOTAL_TYPE).alias("pim_change"),
        F.sum(times * F.col("devengado")).cast(A.TOTAL_TYPE).alias("devengado_change"),
    )
