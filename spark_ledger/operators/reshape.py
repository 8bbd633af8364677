"""Reshaping wide yearly blocks into long rows.

Every reshape is one generator (``inline`` over an array of structs) on top of a single scan,
never a union of one branch per column, so the input is read once however many measures exist.
Filters on the generated columns stay above the generator; prune and filter the wide rows first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_ledger.functions import amounts as A
from spark_ledger.operators.schema import measure_columns
from spark_ledger.spec import LONG_MEASURE_NAMES, LedgerSpec


def unpivot_by_year(df: DataFrame, spec: LedgerSpec, keep, row: Column | None = None, aside: Column | None = None) -> DataFrame:
    """One row per year with ``anio`` and the seven measures (homogenized, lower-case input).

    Rows that fail the condition ``row`` give none. It belongs here if it reads the amounts: a filter
    below the generator would be moved below their casts and parse them a second time. Rows that meet
    the condition ``aside`` give a single one, whose year and measures are NULL.
    """
    rows = []
    for y in spec.years:
        fields = [F.lit(y).cast("int").alias("anio")]
        fields += [F.col(spec.amount(m, y).lower()).alias(LONG_MEASURE_NAMES[m]) for m in spec.metrics]
        rows.append(F.struct(*fields))
    years = F.array(*rows)
    if row is not None:
        years = F.when(row, years)
    if aside is not None:
        none = F.struct(*[F.when(F.lit(False), rows[0][name]).alias(name) for name in ("anio", *map(LONG_MEASURE_NAMES.get, spec.metrics))])
        years = F.when(aside, F.array(none)).otherwise(years)
    return df.select(*[F.col(k) for k in keep], F.inline(years))


def melt_metric_year(df: DataFrame, amount_cols, keep, value=A.lenient_value, yearly=None) -> DataFrame:
    """One row per amount cell: ``tipo_metrica`` (lower-case prefix), ``anio`` and ``monto``.

    Zeros are kept, so the row count is rows times amount columns. ``yearly`` maps the name of a further
    column to a function of the year; it is computed once for each row and year, not for each cell.
    """
    yearly = yearly or {}
    years = {m.year for m in measure_columns(amount_cols, "full")}
    df = df.withColumns({f"_{name}_{y}": of_year(y) for name, of_year in yearly.items() for y in sorted(years)})
    cells = [
        F.struct(
            F.lit(m.metric).alias("tipo_metrica"),
            F.lit(m.year).cast("int").alias("anio"),
            value(F.col(m.column)).alias("monto"),
            *[F.col(f"_{name}_{m.year}").alias(name) for name in yearly],
        )
        for m in measure_columns(amount_cols, "full")
    ]
    return df.select(*[F.col(k) for k in keep], F.inline(F.array(*cells)))


def cells(df: DataFrame, amount_cols, keep, rule: str = "first_token", keep_cell=None, first: bool = False) -> DataFrame:
    """Every non-blank amount cell with its column, ordinal, metric, year, text, value and junk flag.

    ``ordinal`` is the cell's position among ``amount_cols``; first-wins loads use it to prefer
    an earlier column. Junk cells carry ``monto`` NULL and ``is_junk`` true. A row passing the
    row-level junk check casts its cells without matching them one by one; cells are filtered inside
    the generated array (``keep_cell`` over the cell's ``text`` and ``monto``, default: non-blank), so
    dropped cells never become rows. With ``first``, a row gives at most one cell for each metric and year: the
    first that is kept. The selection is plain ``CASE`` expressions rather than a lambda, so it stays in
    generated code.
    """
    measures = measure_columns(amount_cols, rule)
    rows = df.select(*[F.col(k) for k in keep], *[F.col(m.column) for m in measures if m.column not in keep],
                     (~A.any_junk([m.column for m in measures])).alias("_row_clean"))
    clean = F.col("_row_clean")
    keep_cell = keep_cell or non_blank_cell
    chosen: dict[tuple, list[Column]] = {}
    for i, m in enumerate(measures):
        c = F.col(m.column)
        cell = F.struct(
            F.lit(m.column.lower()).alias("column"),
            F.lit(i).alias("ordinal"),
            F.lit(m.metric).alias("tipo_monto"),
            F.lit(m.year).cast("int").alias("anio"),
            c.alias("text"),
            F.when(clean, A.trusted_value(c)).otherwise(A.strict_value(c)).alias("monto"),
        )
        place = (m.metric, m.year) if first else (i,)
        chosen.setdefault(place, []).append(F.when(keep_cell(cell), cell))
    kept = F.array_compact(F.array(*[F.coalesce(*found) for found in chosen.values()]))
    out = rows.select(*[F.col(k) for k in keep], F.inline(kept))
    return out.withColumn("is_junk", F.col("monto").isNull())


def non_blank_cell(s: Column) -> Column:
    return s["text"].isNotNull() & (s["text"] != "")


def positive_cell(s: Column) -> Column:
    return s["monto"] > 0


def positive_or_junk_cell(s: Column) -> Column:
    """Cells a load must see: positive values, and junk text to quarantine."""
    return non_blank_cell(s) & (s["monto"].isNull() | (s["monto"] > 0))


def non_zero_cell(s: Column) -> Column:
    """Cells that say anything: junk text, and numbers other than zero."""
    return non_blank_cell(s) & (s["monto"].isNull() | (s["monto"] != 0))
