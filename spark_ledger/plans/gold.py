"""Raw ledger to gold: the staged build, the one-pass build, and the business summaries on gold.

Staged build: quarantine rows with junk amounts, clean codes and labels, cast amounts with blank
as zero, keep active rows, unpivot the four yearly blocks, keep active years and add the super
key. The one-pass build cleans labels only, has no row filter and keeps a year when all seven
amounts sum above zero.

Plan shape: scan -> project -> filter -> generate -> filter -> project; no shuffle until an
aggregate or the write. The persisted build writes the homogenized table once, partitioned by
its stage (``quarantined``, ``inactive``, ``active``), so that the homogenized and filtered tables
are two partition-pruned reads of one write, and the quarantine keeps the junk cells' raw text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from spark_ledger.functions import amounts as A
from spark_ledger.functions.keys import super_key
from spark_ledger.operators.clean import (
    active_row_flag,
    filter_active_periods,
    homogenize,
    homogenize_columns,
    period_total,
)
from spark_ledger.operators.reshape import unpivot_by_year
from spark_ledger.session import fresh_path
from spark_ledger.sources.tables import LEDGER, read_table
from spark_ledger.spec import ACTIVE_YEAR_METRICS_FOUR, DEFAULT_METRICS, LONG_MEASURE_NAMES, LedgerSpec

# The parts of the gold super key, besides the year.
SUPER_KEY_PARTS = ("key_value", "sec_ejec", "meta", "fuente_financ", "especifica_det")
LONG_MEASURES = tuple(LONG_MEASURE_NAMES[m] for m in DEFAULT_METRICS)


def load_ledger(spark: SparkSession, data_dir: str) -> tuple[DataFrame, LedgerSpec]:
    raw = read_table(spark, data_dir, LEDGER)
    return raw, LedgerSpec.from_columns(raw.columns)


def code_array(spec: LedgerSpec) -> Column:
    return F.array(*[F.col(c.lower()) for c in spec.codes]).alias("codes")


def label_array(spec: LedgerSpec) -> Column:
    return F.array(*[F.col(c.lower()) for c in spec.labels]).alias("labels")


def to_gold(
    homogenized_rows: DataFrame, spec: LedgerSpec, year_metrics=ACTIVE_YEAR_METRICS_FOUR, row: Column | None = None
) -> DataFrame:
    """Unpivot homogenized rows, or those that meet ``row``, to active row-years with the super key."""
    keep = [c.lower() for c in spec.descriptors]
    long_rows = unpivot_by_year(homogenized_rows, spec, keep, row)
    active = filter_active_periods(long_rows, year_metrics)
    return active.withColumn("super_id", super_key([*SUPER_KEY_PARTS, "anio"]))


def gold_output(gold: DataFrame, spec: LedgerSpec) -> DataFrame:
    """The gold columns with codes and labels gathered into arrays in table order."""
    return gold.select(
        "super_id", "key_value", "sec_ejec", code_array(spec), label_array(spec), "anio", *LONG_MEASURES
    )


def staged_gold(raw: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Lazy staged gold with named descriptor columns."""
    return to_gold(homogenize(raw, spec), spec, row=active_row_flag(spec))


def one_pass_gold(raw: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Lazy one-pass gold: raw codes, no row filter, seven-measure year filter."""
    return to_gold(homogenize(raw, spec, clean_codes=False), spec, DEFAULT_METRICS)


def write_one_pass(spark: SparkSession, raw: DataFrame, spec: LedgerSpec) -> tuple[DataFrame, DataFrame]:
    """One-pass gold and the rows it leaves out for junk, both from one scan and one write.

    A junk row is carried through as a year of its own, NULL, with its raw amounts in
    ``junk_values``; the table's partitions tell the two apart.
    """
    junk = F.col("_junk")
    texts = [F.struct(F.lit(c.lower()).alias("column"), F.col(c).alias("text")) for c in spec.amounts]
    found = F.array_compact(F.array(*[F.when(A.is_junk(F.col(c)), text) for c, text in zip(spec.amounts, texts)]))
    flagged = raw.withColumn("_junk", A.any_junk(spec.amounts))
    columns = homogenize_columns(spec, clean_codes=False)
    rows = flagged.select(*columns, F.when(junk, F.map_from_entries(found)).alias("junk_values"))
    keep = [c.lower() for c in spec.descriptors] + ["junk_values"]
    long_rows = unpivot_by_year(rows, spec, keep, aside=F.col("junk_values").isNotNull())
    taken = long_rows.where(F.col("anio").isNull() | (period_total(DEFAULT_METRICS) > 0))
    gold = taken.withColumn("super_id", super_key([*SUPER_KEY_PARTS, "anio"]))
    table = write_gold(spark, gold, name="gold_one_pass")
    return table.where(F.col("anio").isNotNull()).drop("junk_values"), table.where(F.col("anio").isNull())


@dataclass
class Stages:
    """The persisted homogenized table, the frames read from it, and how many rows its write took in."""

    path: str
    table: DataFrame
    raw_rows: int

    @property
    def homogenized(self) -> DataFrame:
        return self.table.where(F.col("stage") != "quarantined").drop("stage", "junk_values")

    @property
    def filtered(self) -> DataFrame:
        return self.table.where(F.col("stage") == "active").drop("stage", "junk_values")

    @property
    def quarantined(self) -> DataFrame:
        return self.table.where(F.col("stage") == "quarantined")


def persist_stages(spark: SparkSession, raw: DataFrame, spec: LedgerSpec, path: str | None = None) -> Stages:
    """Write the homogenized ledger once, partitioned by stage, and read it back.

    Quarantined rows keep their cleaned descriptors, the amounts that did parse and a map of
    junk column to raw text, so nothing of the input is lost. The rows taken in are counted by the
    write itself, so an audit need not read the raw ledger again.
    """
    path = path or fresh_path(spark, "homogenized")
    # The row check is computed once in its own projection and referenced by every amount.
    taken = Observation("ledger rows")
    flagged = raw.observe(taken, F.count("*").alias("n")).withColumn("_junk", A.any_junk(spec.amounts))
    junk = F.col("_junk")
    junk_entries = F.array_compact(
        F.array(
            *[
                F.when(A.is_junk(F.col(c)), F.struct(F.lit(c.lower()).alias("column"), F.col(c).alias("text")))
                for c in spec.amounts
            ]
        )
    )
    # The per-cell listing of junk text is evaluated for quarantined rows only.
    trusted = homogenize_columns(spec)
    strict = homogenize_columns(spec, trusted=False)
    n = len(spec.descriptors)
    amounts = [F.when(junk, s).otherwise(t).alias(c.lower()) for s, t, c in zip(strict[n:], trusted[n:], spec.amounts)]
    staged = flagged.select(
        *trusted[:n],
        *amounts,
        F.when(junk, F.map_from_entries(junk_entries)).alias("junk_values"),
    )
    stage = (
        F.when(F.col("junk_values").isNotNull(), "quarantined")
        .when(active_row_flag(spec), "active")
        .otherwise("inactive")
    )
    staged = staged.withColumn("stage", stage)
    staged.write.mode("overwrite").partitionBy("stage").parquet(path)
    return Stages(path, spark.read.schema(staged.schema).parquet(path), taken.get.get("n", 0))


def write_gold(spark: SparkSession, gold: DataFrame, path: str | None = None, name: str = "gold") -> DataFrame:
    """Write gold partitioned by year to a fresh folder and read it back."""
    path = path or fresh_path(spark, name)
    gold.write.mode("overwrite").partitionBy("anio").parquet(path)
    return spark.read.schema(gold.schema).parquet(path)


def build_staged_gold(spark: SparkSession, raw: DataFrame, spec: LedgerSpec) -> tuple[Stages, DataFrame]:
    """The written stages and the gold table written from them, with every descriptor as a column."""
    stages = persist_stages(spark, raw, spec)
    return stages, write_gold(spark, to_gold(stages.filtered, spec), name="gold_staged")


# Jobs: each takes the session and the folder holding the raw tables.


def gold_staged_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and persist staged gold; the homogenized and filtered stages stay on disk for audits."""
    raw, spec = load_ledger(spark, data_dir)
    return gold_output(build_staged_gold(spark, raw, spec)[1], spec)


def gold_one_pass_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and persist one-pass gold in a single scan; rows with junk amounts are quarantined whole."""
    raw, spec = load_ledger(spark, data_dir)
    return gold_output(write_one_pass(spark, raw, spec)[0], spec)


def yearly_budget_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, opening budget, modified budget and accrued amount per year of staged gold."""
    raw, spec = load_ledger(spark, data_dir)
    gold = staged_gold(raw, spec)
    return gold.groupBy("anio").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("pia").cast(A.TOTAL_TYPE).alias("pia"),
        F.sum("pim").cast(A.TOTAL_TYPE).alias("pim"),
        F.sum("devengado").cast(A.TOTAL_TYPE).alias("devengado"),
    )


def execution_by_unit_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modified budget, accrued amount and execution rate per executing unit and year.

    The hot unit is pre-aggregated on the map side, so skew costs one row per task.
    """
    raw, spec = load_ledger(spark, data_dir)
    agg = staged_gold(raw, spec).groupBy("sec_ejec", "anio").agg(
        F.sum("pim").cast(A.TOTAL_TYPE).alias("pim"),
        F.sum("devengado").cast(A.TOTAL_TYPE).alias("devengado"),
    )
    rate = F.when(F.col("pim") != 0, F.col("devengado").cast("double") / F.col("pim").cast("double"))
    return agg.withColumn("execution_rate", rate)


def spending_by_department_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modified budget, accrued and paid amounts per department of the executing unit and year."""
    raw, spec = load_ledger(spark, data_dir)
    return staged_gold(raw, spec).groupBy("departamento_ejecutora", "anio").agg(
        F.sum("pim").cast(A.TOTAL_TYPE).alias("pim"),
        F.sum("devengado").cast(A.TOTAL_TYPE).alias("devengado"),
        F.sum("girado").cast(A.TOTAL_TYPE).alias("girado"),
    )


def budget_by_funding_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening budget, modified budget and accrued amounts per aggregated funding source and year."""
    raw, spec = load_ledger(spark, data_dir)
    return staged_gold(raw, spec).groupBy("fuente_financ_agregada", "anio").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("pia").cast(A.TOTAL_TYPE).alias("pia"),
        F.sum("pim").cast(A.TOTAL_TYPE).alias("pim"),
        F.sum("devengado").cast(A.TOTAL_TYPE).alias("devengado"),
    )


def gold_variant_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, opening and accrued totals per year of the staged and the one-pass gold.

    Both variants come from one scan: each clean row is homogenized once and tagged with the
    variants it feeds, then one aggregate groups by variant and year.
    """
    raw, spec = load_ledger(spark, data_dir)
    clean = raw.where(~A.any_junk(spec.amounts))
    rows = clean.select(*homogenize_columns(spec, clean_codes=False))
    rows = rows.withColumn("_active", active_row_flag(spec))
    long_rows = unpivot_by_year(rows, spec, ["_active"])
    four = sum_of(ACTIVE_YEAR_METRICS_FOUR) > 0
    seven = sum_of(DEFAULT_METRICS) > 0
    tagged = long_rows.select(
        "anio",
        "pia",
        "devengado",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("_active") & four, F.lit("staged")),
                    F.when(seven, F.lit("one_pass")),
                )
            )
        ).alias("variant"),
    )
    return tagged.groupBy("variant", "anio").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("pia").cast(A.TOTAL_TYPE).alias("total_pia"),
        F.sum("devengado").cast(A.TOTAL_TYPE).alias("total_devengado"),
    )


def sum_of(metrics) -> Column:
    total = None
    for m in metrics:
        c = F.col(LONG_MEASURE_NAMES[m])
        total = c if total is None else total + c
    return total


def execution_by_classifier_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modified budget, accrued amount and execution rate per generic expense class and year."""
    raw, spec = load_ledger(spark, data_dir)
    agg = staged_gold(raw, spec).groupBy("generica", "anio").agg(
        F.sum("pim").cast(A.TOTAL_TYPE).alias("pim"),
        F.sum("devengado").cast(A.TOTAL_TYPE).alias("devengado"),
    )
    rate = F.when(F.col("pim") != 0, F.col("devengado").cast("double") / F.col("pim").cast("double"))
    return agg.withColumn("execution_rate", rate)


def execution_by_region_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Execution rate per department and executing unit over all years, ranked within the department.

    Rank 1 lags most. Units without a modified budget have no rate and share the last rank.
    """
    raw, spec = load_ledger(spark, data_dir)
    units = staged_gold(raw, spec).groupBy("departamento_ejecutora", "sec_ejec").agg(
        F.sum("pim").cast(A.TOTAL_TYPE).alias("pim"),
        F.sum("devengado").cast(A.TOTAL_TYPE).alias("devengado"),
    )
    rate = F.when(F.col("pim") != 0, F.col("devengado").cast("double") / F.col("pim").cast("double"))
    by_rate = Window.partitionBy("departamento_ejecutora").orderBy(F.col("execution_rate").asc_nulls_last())
    return units.withColumn("execution_rate", rate).withColumn("department_rank", F.rank().over(by_rate))
