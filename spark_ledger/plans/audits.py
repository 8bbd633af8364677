"""End-to-end audits of the staged gold build, and wide-against-long reconciliations.

The nine-row audit compares the raw, homogenized, filtered and gold layers. Two aggregates do
all the work: one pass over the raw ledger yields row counts and opening-budget sums of every
wide layer, and one pass over gold yields its row count, distinct super keys and yearly sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_ledger.functions import amounts as A
from spark_ledger.operators.audit import (
    error_percentage,
    long_totals,
    one_row,
    pair_rows,
    wide_totals,
    within_tolerance,
)
from spark_ledger.operators.clean import active_row_flag, homogenize_columns, homogenize
from spark_ledger.operators.profile import exact_copies
from spark_ledger.operators.reshape import unpivot_by_year
from spark_ledger.operators.schema import measure_columns
from spark_ledger.plans.gold import Stages, build_staged_gold, load_ledger, to_gold
from spark_ledger.spec import LONG_MEASURE_NAMES, LedgerSpec

ROW_PARITY = "1. Raw-Homogenized Integrity"
ROWS_REMOVED = "2. Zero-Row Filtering (Clean)"
TOTAL_PIA = "3. Total PIM Reconciliation (2022-2025)"
SUPER_ID_UNIQUE = "4. Super ID Uniqueness (Primary Key)"
NULL_PIA = "5. Null Values in Filtered Table"
ANNUAL_VARIANCE = "6. Annual Variance {year}"


def layer_stats(raw: DataFrame, spec: LedgerSpec, metric: str = "PIA") -> DataFrame:
    """One row from one scan: raw, homogenized and filtered row counts, filtered sums of the
    metric per year and in total, and filtered rows with a NULL yearly metric."""
    junk = A.any_junk(spec.amounts)
    cols = [spec.amount(metric, y).lower() for y in spec.years]
    rows = raw.select(junk.alias("_junk"), *homogenize_columns(spec))
    rows = rows.withColumn("_active", ~F.col("_junk") & active_row_flag(spec))
    active = F.col("_active")
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    aggs = [
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~F.col("_junk")).alias("homogenized_rows"),
        F.count_if(active).alias("filtered_rows"),
        F.count_if(active & any_null).alias("filtered_null_rows"),
        F.sum(F.when(active, sum(F.coalesce(F.col(c), F.lit(0)) for c in cols))).cast(A.TOTAL_TYPE).alias("filtered_total"),
    ]
    aggs += [F.sum(F.when(active, F.col(c))).cast(A.TOTAL_TYPE).alias(f"filtered_{y}") for c, y in zip(cols, spec.years)]
    return rows.agg(*aggs)


def gold_stats(gold: DataFrame, spec: LedgerSpec, measure: str = "pia") -> DataFrame:
    """One row: gold rows, distinct super keys, the measure's total and yearly sums."""
    aggs = [
        F.count(F.lit(1)).alias("gold_rows"),
        F.count_distinct("super_id").alias("gold_distinct_ids"),
        F.sum(measure).cast(A.TOTAL_TYPE).alias("gold_total"),
    ]
    aggs += [F.sum(F.when(F.col("anio") == y, F.col(measure))).cast(A.TOTAL_TYPE).alias(f"gold_{y}") for y in spec.years]
    return gold.agg(*aggs)


def staged_layers(raw: DataFrame, spec: LedgerSpec) -> tuple[DataFrame, DataFrame]:
    filtered = homogenize(raw, spec).where(active_row_flag(spec))
    return layer_stats(raw, spec), gold_stats(to_gold(filtered, spec), spec)


def audit_tables(stages: Stages, gold: DataFrame, spec: LedgerSpec) -> DataFrame:
    """The nine-row audit of tables as they are stored, so rows lost in a write show up.

    The raw ledger is not read: its rows were counted as the first write took them in.
    """
    cols = [F.col(spec.amount("PIA", y).lower()) for y in spec.years]
    active = F.col("stage") == "active"
    sums = [F.sum(F.when(active, c)).cast(A.TOTAL_TYPE).alias(f"filtered_{y}") for c, y in zip(cols, spec.years)]
    layers = stages.table.agg(
        F.lit(stages.raw_rows).cast("long").alias("raw_rows"),
        F.count_if(F.col("stage") != "quarantined").alias("homogenized_rows"),
        F.count_if(active).alias("filtered_rows"),
        F.count_if(active & F.greatest(*[c.isNull() for c in cols])).alias("filtered_null_rows"),
        F.sum(F.when(active, sum(F.coalesce(c, F.lit(0)) for c in cols))).cast(A.TOTAL_TYPE).alias("filtered_total"),
        *sums,
    )
    return with_status(audit_check_rows(one_row([layers, gold_stats(gold, spec)]), spec))


def check_pairs(spec: LedgerSpec):
    pairs = [
        (ROW_PARITY, "raw_rows", "homogenized_rows"),
        (ROWS_REMOVED, "homogenized_rows", "filtered_rows"),
        (TOTAL_PIA, "filtered_total", "gold_total"),
        (SUPER_ID_UNIQUE, "gold_rows", "gold_distinct_ids"),
        (NULL_PIA, "filtered_rows", "filtered_null_rows"),
    ]
    pairs += [(ANNUAL_VARIANCE.format(year=y), f"filtered_{y}", f"gold_{y}") for y in spec.years]
    return pairs


def audit_check_rows(stats: DataFrame, spec: LedgerSpec, names=None) -> DataFrame:
    """The (validation, valor_a, valor_b) rows of the staged audit, from the gathered stats."""
    pairs = [p for p in check_pairs(spec) if names is None or p[0] in names]
    return pair_rows(stats, pairs)


def with_status(checks: DataFrame) -> DataFrame:
    """Add abs_diff, error_percentage and audit_status to check rows."""
    a, b, v = F.col("valor_a"), F.col("valor_b"), F.col("validation")
    status = (
        F.when(v.isin(ROW_PARITY, SUPER_ID_UNIQUE), F.when(a == b, "OK").otherwise("REVIEW"))
        .when(v == ROWS_REMOVED, "INFO")
        .when(v == NULL_PIA, F.when(b == 0, "OK").otherwise("WARN"))
        .when((v == TOTAL_PIA) | v.startswith("6. "), F.when(within_tolerance(a, b), "IMMATERIAL").otherwise("REVIEW"))
        .otherwise("REVIEW")
    )
    return checks.select(
        "validation",
        "valor_a",
        "valor_b",
        F.abs(a - b).cast(A.TOTAL_TYPE).alias("abs_diff"),
        error_percentage(a, b, 6).alias("error_percentage"),
        F.coalesce(status, F.lit("REVIEW")).alias("audit_status"),
    )


def with_passed(checks: DataFrame) -> DataFrame:
    """Add the boolean verdict of each check row."""
    a, b, v = F.col("valor_a"), F.col("valor_b"), F.col("validation")
    passed = (
        F.when(v.isin(ROW_PARITY, SUPER_ID_UNIQUE), a == b)
        .when(v == ROWS_REMOVED, F.lit(True))
        .when(v == NULL_PIA, b == 0)
        .otherwise(within_tolerance(a, b))
    )
    return checks.withColumn("passed", F.coalesce(passed, F.lit(False)))


def _checks(spark: SparkSession, data_dir: str, names, need_gold: bool) -> DataFrame:
    raw, spec = load_ledger(spark, data_dir)
    layers, gold = staged_layers(raw, spec)
    stats = one_row([layers, gold]) if need_gold else layers
    return audit_check_rows(stats, spec, names)


def gold_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build staged gold and audit what was written: nine checks with statuses."""
    raw, spec = load_ledger(spark, data_dir)
    stages, gold = build_staged_gold(spark, raw, spec)
    return audit_tables(stages, gold, spec)


def audit_check_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine audit check rows stacked with counts and sums in one decimal type."""
    return _checks(spark, data_dir, None, True)


def check_row_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows against homogenized rows; fails when rows were quarantined."""
    return with_passed(_checks(spark, data_dir, [ROW_PARITY], False))


def check_rows_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by the activity filter; informational."""
    return with_passed(_checks(spark, data_dir, [ROWS_REMOVED], False))


def check_total_pia(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-year opening budget of the filtered wide table against gold."""
    return with_passed(_checks(spark, data_dir, [TOTAL_PIA], True))


def check_super_id_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows against distinct super keys."""
    raw, spec = load_ledger(spark, data_dir)
    _, gold = staged_layers(raw, spec)
    return with_passed(audit_check_rows(gold.select("gold_rows", "gold_distinct_ids"), spec, [SUPER_ID_UNIQUE]))


def check_null_pia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered rows with a missing yearly opening budget."""
    return with_passed(_checks(spark, data_dir, [NULL_PIA], False))


def check_annual_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening budget per year, filtered wide table against gold."""
    raw, spec = load_ledger(spark, data_dir)
    names = [ANNUAL_VARIANCE.format(year=y) for y in spec.years]
    return with_passed(_checks(spark, data_dir, names, True))


def filter_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homogenized rows, rows kept by the activity filter, and rows removed."""
    raw, spec = load_ledger(spark, data_dir)
    s = layer_stats(raw, spec)
    return s.select(
        F.col("homogenized_rows").alias("total_original"),
        F.col("filtered_rows").alias("total_filtrado"),
        (F.col("homogenized_rows") - F.col("filtered_rows")).alias("filas_eliminadas"),
    )


# Wide against long reconciliation.

# Measure pairs compared between the wide extract and the long table.
PAIR_METRICS = ("PIA", "PIM", "DEVENGADO")
PAIR_YEARS = (2024, 2025)


def wide_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of each raw amount column's plain-number cells."""
    raw, spec = load_ledger(spark, data_dir)
    return wide_totals(raw, spec.amounts)


def long_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sums of the homogenized long ledger per year and measure, pivoted back to wide."""
    raw, spec = load_ledger(spark, data_dir)
    long_rows = unpivot_by_year(homogenize(raw, spec), spec, [])
    names = {LONG_MEASURE_NAMES[m]: m.lower() for m in spec.metrics}
    return long_totals(long_rows, list(names), spec.years, names)


def pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide raw totals against staged long totals for chosen measures and years."""
    raw, spec = load_ledger(spark, data_dir)
    cols = [spec.amount(m, y) for y in PAIR_YEARS for m in PAIR_METRICS]
    wide = wide_totals(raw, cols, prefix="wide_")
    long_rows = unpivot_by_year(homogenize(raw, spec), spec, [])
    names = {LONG_MEASURE_NAMES[m]: m.lower() for m in PAIR_METRICS}
    long = long_totals(long_rows, list(names), PAIR_YEARS, names, prefix="long_")
    pairs = [(f"{m} {y}", f"wide_{m.lower()}_{y}", f"long_{m.lower()}_{y}") for y in PAIR_YEARS for m in PAIR_METRICS]
    return pair_rows(one_row([wide, long]), pairs)


def super_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Super keys of staged gold occurring more than once (empty when the key is unique)."""
    raw, spec = load_ledger(spark, data_dir)
    filtered = homogenize(raw, spec).where(active_row_flag(spec))
    gold = to_gold(filtered, spec)
    return gold.groupBy("super_id").agg(F.count(F.lit(1)).alias("count")).where(F.col("count") > 1)


def duplicate_overstatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """By how much verbatim repeated lines overstate each yearly total.

    Only the groups of copies are weighed, each by its copies beyond the first.
    """
    raw, spec = load_ledger(spark, data_dir)
    extra = (F.col("copies") - 1).cast("decimal(18,0)")
    surplus = exact_copies(raw).agg(
        *[F.sum(A.strict_value(F.col(c)) * extra).cast(A.TOTAL_TYPE).alias(f"extra_{c}") for c in spec.amounts]
    )
    totals = one_row([wide_totals(raw, spec.amounts), surplus])
    zero = F.lit(0).cast(A.TOTAL_TYPE)
    entries = [
        F.struct(
            F.lit(m.metric).alias("metric"),
            F.lit(m.year).cast("int").alias("anio"),
            F.coalesce(f"total_{m.column}", zero).alias("total_all"),
            F.coalesce(f"extra_{m.column}", zero).alias("overstated"),
        )
        for m in measure_columns([c.lower() for c in spec.amounts], "full")
    ]
    rows = totals.select(F.inline(F.array(*entries)))
    once = (F.col("total_all") - F.col("overstated")).cast(A.TOTAL_TYPE)
    return rows.select("metric", "anio", "total_all", once.alias("total_once"), "overstated")
