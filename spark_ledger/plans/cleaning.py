"""Jobs exposing the cleaning, casting, filtering, keying and reshaping steps one by one.

Each job reads the raw ledger and returns one step's output, so a data team can inspect any
stage of the pipeline on the full table. All of them are projections, filters and generators over
the scan; none shuffles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_ledger.functions import amounts as A
from spark_ledger.functions.keys import fact_key as fact_key_expr
from spark_ledger.functions.keys import silver_key as silver_key_expr
from spark_ledger.functions.keys import super_key as super_key_expr
from spark_ledger.functions.text import clean_code, clean_label
from spark_ledger.operators.clean import (
    active_row_flag,
    homogenize,
    junk_cells,
    part_junk_rows,
    period_total,
    set_junk_aside,
)
from spark_ledger.operators.reshape import cells, melt_metric_year, positive_cell, unpivot_by_year
from spark_ledger.plans.gold import (
    SUPER_KEY_PARTS,
    Stages,
    code_array,
    label_array,
    load_ledger,
    persist_stages,
)
from spark_ledger.spec import ACTIVE_YEAR_METRICS_FOUR, DEFAULT_METRICS, LedgerSpec

# The code columns in the order in which the outputs list them.
CODE_OUTPUT_ORDER = (
    "nivel_gobierno", "sector", "pliego", "departamento_ejecutora", "provincia_ejecutora",
    "distrito_ejecutora", "ejecutora", "programa_ppto", "tipo_act_proy", "act_proy", "componente",
    "funcion", "division_funcional", "grupo_funcional", "finalidad", "meta", "departamento_meta",
    "fuente_financ", "fuente_financ_agregada", "tipo_recurso", "categ_gasto", "tipo_transaccion",
    "generica", "subgenerica", "subgenerica_det", "especifica", "especifica_det",
)
# The silver key parts, besides the year.
SILVER_KEY_PARTS = ("KEY_VALUE", "SEC_EJEC", "META", "FUENTE_FINANC_AGREGADA", "ESPECIFICA_DET")
# Key columns carried by the long ledger outputs.
LONG_KEYS = ("key_value", "sec_ejec", "meta", "fuente_financ", "especifica_det")


def normalize_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27 code columns trimmed of spaces and upper-cased."""
    raw, spec = load_ledger(spark, data_dir)
    by_lower = {c.lower(): c for c in spec.codes}
    order = [c for c in CODE_OUTPUT_ORDER if c in by_lower] + [
        c for c in by_lower if c not in CODE_OUTPUT_ORDER
    ]
    return raw.select(
        F.col(spec.key).alias("key_value"), *[clean_code(F.col(by_lower[c])).alias(c) for c in order]
    )


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 label columns with acute vowels folded, trimmed and upper-cased, listed in the
    order of their codes."""
    raw, spec = load_ledger(spark, data_dir)
    by_lower = {c.lower(): c for c in spec.labels}
    listed = [f"{c}_nombre" for c in CODE_OUTPUT_ORDER if f"{c}_nombre" in by_lower]
    order = listed + [c for c in by_lower if c not in listed]
    return raw.select(
        F.col(spec.key).alias("key_value"), *[clean_label(F.col(by_lower[c])).alias(c) for c in order]
    )


def _amounts(spec: LedgerSpec, cast: Callable[[Column], Column]) -> list[Column]:
    return [F.col(spec.key).alias("key_value"), *[cast(F.col(c)).alias(c.lower()) for c in spec.amounts]]


def amounts_zero_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts as decimals with blank as zero; rows holding junk are quarantined."""
    raw, spec = load_ledger(spark, data_dir)
    return part_junk_rows(raw, spec, _amounts(spec, A.trusted_blank_as_zero), "amounts-zero")[0]


def amounts_null_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts as decimals with blank kept NULL; rows holding junk are quarantined."""
    raw, spec = load_ledger(spark, data_dir)
    return part_junk_rows(raw, spec, _amounts(spec, A.trusted_value), "amounts-null")[0]


def amounts_lenient_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amounts as decimals where anything but an exact plain number is zero."""
    raw, spec = load_ledger(spark, data_dir)
    return raw.select(*_amounts(spec, A.lenient_value))


def homogenized_output(stages: Stages, spec) -> DataFrame:
    h = stages.homogenized
    return h.select("key_value", "sec_ejec", code_array(spec), label_array(spec), *[c.lower() for c in spec.amounts])


def homogenize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The homogenized ledger, persisted with its quarantine partition for later audits."""
    raw, spec = load_ledger(spark, data_dir)
    return homogenized_output(persist_stages(spark, raw, spec), spec)


def active_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homogenized rows whose six main amounts summed over all years are positive."""
    raw, spec = load_ledger(spark, data_dir)
    kept = homogenize(raw, spec).where(active_row_flag(spec))
    return kept.select(*LONG_KEYS, *[c.lower() for c in spec.amounts])


def active_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-years kept by the four-measure and the seven-measure rules, tagged by rule."""
    raw, spec = load_ledger(spark, data_dir)
    long_rows = unpivot_by_year(homogenize(raw, spec), spec, LONG_KEYS)
    rules = F.array_compact(
        F.array(
            F.when(period_total(ACTIVE_YEAR_METRICS_FOUR) > 0, F.lit("four")),
            F.when(period_total(DEFAULT_METRICS) > 0, F.lit("seven")),
        )
    )
    return long_rows.select(F.explode(rules).alias("rule"), *LONG_KEYS, "anio")


def year_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four rows per homogenized row, one per year, with the seven measures."""
    raw, spec = load_ledger(spark, data_dir)
    return unpivot_by_year(homogenize(raw, spec), spec, LONG_KEYS)


def super_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold super key of every homogenized row and year."""
    raw, spec = load_ledger(spark, data_dir)
    years = F.array(*[F.lit(y) for y in spec.years])
    rows = homogenize(raw, spec).select(*SUPER_KEY_PARTS, F.explode(years).alias("anio"))
    return rows.select("key_value", F.col("anio").cast("int"), super_key_expr([*SUPER_KEY_PARTS, "anio"]).alias("super_id"))


def silver_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver row key of every raw row and year (the metric is not hashed)."""
    raw, spec = load_ledger(spark, data_dir)
    years = F.array(*[F.lit(y) for y in spec.years])
    rows = raw.select(*SILVER_KEY_PARTS, F.explode(years).alias("anio"))
    return rows.select(
        F.col("KEY_VALUE").alias("key_value"),
        F.col("anio").cast("int"),
        silver_key_expr([*SILVER_KEY_PARTS, "anio"]).alias("pk_md5"),
    )


def fact_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact key of every positive amount cell under the first-token metric rule."""
    raw, spec = load_ledger(spark, data_dir)
    c = cells(raw, spec.measures, [spec.key], "first_token", positive_cell)
    return c.select(
        F.col(spec.key).alias("key_value"),
        "anio",
        "tipo_monto",
        fact_key_expr(F.col(spec.key), F.col("anio"), F.col("tipo_monto")).alias("fact_key"),
    )


def positive_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount cells that parse to a number above zero; junk cells are quarantined."""
    raw, spec = load_ledger(spark, data_dir)
    set_junk_aside(raw, spec, "positive-cells")
    c = cells(raw, spec.measures, [spec.key], "full", positive_cell)
    return c.select(F.col(spec.key).alias("key_value"), "column", "monto")


def fact_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive cells of every discovered measure under both metric rules; junk is quarantined."""
    raw, spec = load_ledger(spark, data_dir)
    set_junk_aside(raw, spec, "fact-cells")
    c = cells(raw, spec.measures, [spec.key], "first_token", positive_cell)
    full_metric = F.upper(F.regexp_extract("column", r"^(.*)_([0-9]{4})$", 1))
    full_year = F.regexp_extract("column", r"^(.*)_([0-9]{4})$", 2).cast("int")
    rules = F.array(
        F.struct(F.lit("first_token").alias("rule"), F.col("tipo_monto"), F.col("anio")),
        F.struct(F.lit("full").alias("rule"), full_metric.alias("tipo_monto"), full_year.alias("anio")),
    )
    out = c.select(F.col(spec.key).alias("key_value"), "monto", F.inline(rules))
    return out.select("key_value", "rule", "tipo_monto", "anio", "monto")


def metric_year_melt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every amount cell as its own row with metric, year and lenient amount, zeros kept."""
    raw, spec = load_ledger(spark, data_dir)
    return melt_metric_year(raw.select(F.col(spec.key).alias("key_value"), *spec.amounts), spec.amounts, ["key_value"])


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every junk amount cell of the ledger: the row's ids, the column and its raw text.

    Only rows failing the row-level check are unpacked cell by cell, so the report costs one
    pattern match per clean row.
    """
    raw, spec = load_ledger(spark, data_dir)
    return junk_cells(raw, spec)
