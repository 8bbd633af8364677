"""Cleaning: codes, labels, amount casts, quarantine of junk, and activity filters.

All of these are single projections or filters, so they fuse with the scan and with each other
into one stage; none of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_ledger.functions import amounts as A
from spark_ledger.functions.text import clean_code, clean_label
from spark_ledger.session import fresh_path
from spark_ledger.spec import ACTIVE_ROW_METRICS, ACTIVE_YEAR_METRICS_FOUR, LONG_MEASURE_NAMES, LedgerSpec


def normalize_codes(df: DataFrame, cols) -> DataFrame:
    """Trim spaces and upper-case the given code columns, keeping their names."""
    return df.withColumns({c: clean_code(F.col(c)) for c in cols})


def normalize_labels(df: DataFrame, cols) -> DataFrame:
    """Fold acute vowels, trim spaces and upper-case the given label columns."""
    return df.withColumns({c: clean_label(F.col(c)) for c in cols})


def junk_flag(spec: LedgerSpec) -> Column:
    return A.any_junk(spec.amounts)


def split_junk(df: DataFrame, spec: LedgerSpec) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with the names of their junk columns)."""
    flag = junk_flag(spec)
    clean = df.where(~flag)
    bad = df.where(flag).withColumn("junk_columns", A.junk_columns(spec.amounts))
    return clean, bad


def part_junk_rows(df: DataFrame, spec: LedgerSpec, columns: list[Column], job: str) -> tuple[DataFrame, DataFrame]:
    """``columns`` of the rows with sound amounts, and all other rows whole, with their ``junk_columns``.

    Both are read from one table, which one scan of ``df`` writes, partitioned by outcome. So a job that
    leaves rows out also keeps them, and reads its input once. Columns may use the trusted casts.
    """
    path = fresh_path(df.sparkSession, job)
    junk = F.col("_junk")
    whole = F.struct(*df.columns, A.junk_columns(spec.amounts).alias("junk_columns"))
    parted = df.withColumn("_junk", junk_flag(spec)).select(
        F.when(~junk, F.struct(*columns)).alias("sound"), F.when(junk, whole).alias("aside"), junk.alias("is_junk")
    )
    parted.write.partitionBy("is_junk").parquet(path)
    table = df.sparkSession.read.schema(parted.schema).parquet(path)
    return table.where(~F.col("is_junk")).select("sound.*"), table.where("is_junk").select("aside.*")


def junk_cells(df: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Every junk cell of the dated columns: the row's ids, the column and its raw text.

    Only rows that fail the row-level check are unpacked cell by cell.
    """
    entries = [
        F.when(A.is_junk(F.col(c)), F.struct(F.lit(c.lower()).alias("column"), F.col(c).alias("text"))) for c in spec.measures
    ]
    bad = df.where(A.any_junk(spec.measures))
    return bad.select(
        F.col(spec.key).alias("key_value"), F.col(spec.unit).alias("sec_ejec"), F.inline(F.array_compact(F.array(*entries)))
    )


def set_junk_aside(df: DataFrame, spec: LedgerSpec, job: str) -> str:
    """Write the junk cells that a job leaves out to its own quarantine table; returns its path."""
    path = fresh_path(df.sparkSession, f"quarantine-{job}")
    junk_cells(df, spec).write.parquet(path)
    return path


def homogenize_columns(spec: LedgerSpec, clean_codes: bool = True, trusted: bool = True) -> list[Column]:
    """Projection of the homogenized ledger with lower-case names.

    Ids pass through, codes are trimmed and upper-cased (unless ``clean_codes`` is off), labels
    are folded and amounts are cast with blank as zero. With ``trusted`` the rows are known to
    be junk-free, so amounts are cast without matching the number pattern again.
    """
    out = []
    for c in spec.descriptors:
        if c in spec.labels:
            out.append(clean_label(F.col(c)).alias(c.lower()))
        elif c in spec.codes and clean_codes:
            out.append(clean_code(F.col(c)).alias(c.lower()))
        else:
            out.append(F.col(c).alias(c.lower()))
    cast = A.trusted_blank_as_zero if trusted else A.blank_as_zero
    out += [cast(F.col(c)).alias(c.lower()) for c in spec.amounts]
    return out


def homogenize(df: DataFrame, spec: LedgerSpec, clean_codes: bool = True) -> DataFrame:
    """Homogenized rows of the clean (junk-free) input: one projection, row count unchanged."""
    return df.where(~junk_flag(spec)).select(*homogenize_columns(spec, clean_codes))


def row_total(spec: LedgerSpec, metrics=ACTIVE_ROW_METRICS, lower: bool = True) -> Column:
    """Sum of the given metrics over all years (blanks already 0)."""
    total = None
    for y in spec.years:
        for m in metrics:
            name = spec.amount(m, y)
            c = F.col(name.lower() if lower else name)
            total = c if total is None else total + c
    return total


def active_row_flag(spec: LedgerSpec, rule: str = "positive_sum") -> Column:
    """Whether a homogenized row is active.

    ``positive_sum`` keeps rows whose six main metrics sum above 0 over all years, so offsetting
    amounts cancel; ``any_nonzero`` keeps rows with any non-zero cell among them.
    """
    if rule == "positive_sum":
        return row_total(spec) > 0
    if rule == "any_nonzero":
        cond = F.lit(False)
        for y in spec.years:
            for m in ACTIVE_ROW_METRICS:
                cond = cond | (F.col(spec.amount(m, y).lower()) != 0)
        return cond
    raise ValueError(f"unknown activity rule {rule!r}")


def period_total(metrics) -> Column:
    """Sum of the given measures of one long row."""
    total = None
    for m in metrics:
        c = F.col(LONG_MEASURE_NAMES[m])
        total = c if total is None else total + c
    return total


def filter_active_periods(long_df: DataFrame, metrics=ACTIVE_YEAR_METRICS_FOUR) -> DataFrame:
    """Keep row-years whose chosen measures sum above 0."""
    return long_df.where(period_total(metrics) > 0)
