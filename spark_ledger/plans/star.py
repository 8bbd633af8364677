"""Bronze to star schema: four dimensions with dense ids, then the fact of positive amount cells.

Plan: the dimensions are built (one aggregate each) and persisted before the fact joins them,
so their ids cannot change under the fact. The fact joins each bronze row to the dimensions
*before* unpivoting and generates only positive cells. Rows whose publisher id occurs once give their part
of the fact in place; for the others the first candidate per fact key is kept with an aggregate (map-side
partial, so a repeated publisher id never gathers in one task). The written fact is checked before its
folder is handed on, so a failed check publishes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from spark_ledger.functions import amounts as A
from spark_ledger.functions.keys import fact_key
from spark_ledger.operators import star as S
from spark_ledger.operators.audit import error_percentage, one_row, pair_rows, wide_totals
from spark_ledger.operators.profile import part_by_repeats
from spark_ledger.operators.reshape import cells, non_zero_cell, positive_cell, positive_or_junk_cell
from spark_ledger.operators.schema import measure_columns
from spark_ledger.plans.bronze import to_bronze
from spark_ledger.session import fresh_path
from spark_ledger.sources.tables import LEDGER, read_table

FACT_COLUMNS = (
    "fact_key", "key_value", "id_institucion", "id_geografia", "id_clasificador", "id_programa",
    "anio", "tipo_monto", "monto",
)
ID_COLUMNS = ("id_institucion", "id_geografia", "id_clasificador", "id_programa")


class KeyViolation(RuntimeError):
    """A table failed its primary or foreign key check and was not published."""


@dataclass
class Star:
    dims: dict[str, tuple[DataFrame, int]]
    fact: DataFrame
    fact_path: str
    quarantine: DataFrame


def load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_bronze(read_table(spark, data_dir, LEDGER))


def persist_dimensions(spark: SparkSession, bronze: DataFrame, dimensions=S.DIMENSIONS) -> dict[str, tuple[DataFrame, int]]:
    """Build the dimensions in one pass, write each as its own table and read it back with its size."""
    combined, sizes = S.build_dimensions(bronze, dimensions)
    path = fresh_path(spark, "dimensions")
    tables = {}
    for d in dimensions:
        S.dimension_view(combined, d).write.parquet(f"{path}/{d.name}")
        tables[d.name] = spark.read.parquet(f"{path}/{d.name}"), sizes.get(d.name, 0)
    return tables


def amount_columns(bronze: DataFrame) -> list[str]:
    return [m.column for m in measure_columns(bronze.columns, "full")]


def fact_candidates(bronze: DataFrame, dims, metric_rule: str = "first_token") -> DataFrame:
    """The positive amount cells of rows with an id that join all four dimensions, with their fact keys.

    Where two cells of a row have one fact key, only the first, by column, is a candidate.
    """
    amounts = amount_columns(bronze)
    keys = sorted({c for d in S.DIMENSIONS for c in d.source_keys})
    rows = bronze.where(F.col("key_value").isNotNull()).select("key_value", *keys, *amounts)
    joined = S.star_lookup(rows, dims).select("key_value", *ID_COLUMNS, *amounts)
    found = cells(joined, amounts, ["key_value", *ID_COLUMNS], metric_rule, positive_cell, first=True)
    key = fact_key(F.col("key_value"), F.col("anio"), F.col("tipo_monto"))
    return found.withColumn("fact_key", key).select(*FACT_COLUMNS, "ordinal")


def fact_quarantine(bronze: DataFrame) -> DataFrame:
    """Cells that no load can place, with their text: junk, and amounts of rows without an id.

    They are taken from bronze itself, so those of rows that miss a dimension are kept too.
    """
    amounts = amount_columns(bronze)
    suspect = bronze.where(A.any_junk(amounts) | F.col("key_value").isNull())
    found = cells(suspect, amounts, ["key_value", "sec_ejec"], "first_token", positive_or_junk_cell)
    return found.where(F.col("is_junk") | F.col("key_value").isNull()).select("key_value", "sec_ejec", "column", "text", "is_junk")


def first_per_fact_key(candidates: DataFrame) -> DataFrame:
    """One row per fact key; the lowest column ordinal wins, so a monthly commitment beats the
    annual one, and among repeated publisher ids the smallest candidate row wins."""
    picked = S.first_wins(
        candidates.select(*FACT_COLUMNS, "ordinal"),
        "fact_key",
        ["ordinal", "monto", *ID_COLUMNS],
    )
    return picked.select(*FACT_COLUMNS)


def fact_rows(bronze: DataFrame, dims, metric_rule: str = "first_token") -> DataFrame:
    """The fact: what ``first_per_fact_key`` keeps of all candidates.

    Cells of different rows share a fact key only if the rows share their publisher id, so only the cells
    of ids that may repeat are shuffled.
    """
    single, repeats = part_by_repeats(bronze.where(F.col("key_value").isNotNull()), "key_value")
    kept = first_per_fact_key(fact_candidates(repeats, dims, metric_rule))
    return fact_candidates(single, dims, metric_rule).select(*FACT_COLUMNS).unionByName(kept)


def validate_fact(fact: DataFrame, dims) -> None:
    """Raise when a fact key is NULL or repeated, or an id is missing from its dimension."""
    if not S.primary_key_violations(fact, ["fact_key"]).isEmpty():
        raise KeyViolation("fact not published: a fact key is NULL or repeated")
    if not S.foreign_key_violations(fact, dims).isEmpty():
        raise KeyViolation("fact not published: an id is missing from its dimension")


def build_star(spark: SparkSession, bronze: DataFrame, metric_rule: str = "first_token") -> Star:
    """Dimensions, quarantine and fact, all written to fresh folders.

    The fact is checked as it was written; its folder is handed on only if every key holds.
    """
    dims = persist_dimensions(spark, bronze)
    aside = fresh_path(spark, "fact_quarantine")
    fact_quarantine(bronze).write.parquet(aside)
    fact = fact_rows(bronze, dims, metric_rule)
    fact_path = fresh_path(spark, "fact")
    fact.write.partitionBy("anio").parquet(fact_path)
    written = spark.read.schema(fact.schema).parquet(fact_path).select(*FACT_COLUMNS)
    validate_fact(written, dims)
    return Star(dims, written, fact_path, spark.read.parquet(aside))


def committed_batches(spark: SparkSession, target_path: str) -> set[tuple[int, int]]:
    """(batches of the load, batch) for every batch that a target holds."""
    try:
        rows = spark.read.parquet(target_path).select("of", "batch").distinct().collect()
    except AnalysisException as error:
        # No folder yet, or one in which no batch was finished.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return set()
    return {tuple(r) for r in rows}


def load_fact_resumable(spark: SparkSession, candidates: DataFrame, target_path: str, n_batches: int = 8,
                        stop_after: int | None = None) -> DataFrame:
    """Load fact candidates in batches, resuming after the last committed batch.

    A candidate's batch is a hash bucket of its fact key, so all candidates of one key meet in
    one batch, and no other batch can hold it. Each batch keeps its first candidate per key and is
    committed as its own partition (an interrupted batch leaves no partition and is redone). Only
    keys that came with another number of batches are looked up in the target.
    The candidates of the batches that this run loads are computed once and stored by batch. Of those, only
    the ones whose fact key may repeat are shuffled.
    ``stop_after`` stops after that many batches of this run, as an interruption would.
    """
    bucketed = candidates.withColumn("batch", F.pmod(F.xxhash64("fact_key"), F.lit(n_batches)).cast("int"))
    committed = committed_batches(spark, target_path)
    done = [b for n, b in committed if n == n_batches]
    ahead = [b for b in range(n_batches) if b not in done][:stop_after]
    waiting = fresh_path(spark, "fact-batches")
    bucketed.where(F.col("batch").isin(ahead)).write.partitionBy("batch").parquet(waiting)
    bucketed = spark.read.schema(bucketed.schema).parquet(waiting)
    for b in ahead:
        single, repeats = part_by_repeats(bucketed.where(F.col("batch") == b), "fact_key")
        firsts = single.select(*FACT_COLUMNS).unionByName(first_per_fact_key(repeats))
        if len(done) < len(committed):
            loaded = spark.read.parquet(target_path).where(F.col("of") != n_batches).select("fact_key")
            firsts = firsts.join(loaded, "fact_key", "left_anti")
        (
            firsts.withColumns({"of": F.lit(n_batches), "batch": F.lit(b)})
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("of", "batch")
            .parquet(target_path)
        )
    return spark.read.parquet(target_path).select(*FACT_COLUMNS)


# Jobs.


def _dimension_job(spark: SparkSession, data_dir: str, dim: S.Dimension) -> DataFrame:
    dims = persist_dimensions(spark, load_bronze(spark, data_dir), [dim])
    return dims[dim.name][0]


def dim_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Institution dimension: one row per (sec_ejec, ejecutora) with labels and a dense id."""
    return _dimension_job(spark, data_dir, S.INSTITUTION)


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geography dimension: one row per department, province and district code triple."""
    return _dimension_job(spark, data_dir, S.GEOGRAPHY)


def dim_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expense-classifier dimension keyed by generic and detailed specific code."""
    return _dimension_job(spark, data_dir, S.CLASSIFIER)


def dim_program(spark: SparkSession, data_dir: str) -> DataFrame:
    """Programme dimension keyed by activity code."""
    return _dimension_job(spark, data_dir, S.PROGRAMME)


def star_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ledger row with the four dimension ids of its natural keys."""
    bronze = load_bronze(spark, data_dir)
    dims = persist_dimensions(spark, bronze)
    keys = sorted({c for d in S.DIMENSIONS for c in d.source_keys})
    return S.star_lookup(bronze.select("key_value", *keys), dims).select("key_value", *ID_COLUMNS)


def orphan_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows finding no dimension row, on the unit-code-only check and on each full natural key."""
    bronze = load_bronze(spark, data_dir)
    dims = persist_dimensions(spark, bronze)
    checks = [("institution_sec_ejec", [("sec_ejec", "sec_ejec")], *dims["institution"])]
    checks += [(d.name, list(d.keys), *dims[d.name]) for d in S.DIMENSIONS]
    keys = sorted({c for d in S.DIMENSIONS for c in d.source_keys})
    flagged = S.match_flags(bronze.select(*keys), checks)
    row = flagged.agg(*[F.count_if(~F.col(f"_hit_{name}")).alias(name) for name, *_ in checks])
    entries = [F.struct(F.lit(name).alias("check_name"), F.col(name).alias("orphans")) for name, *_ in checks]
    return row.select(F.inline(F.array(*entries)))


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-NULL executing-unit codes numbered densely from 1 in code order."""
    raw = read_table(spark, data_dir, LEDGER)
    codes = raw.select(F.col("SEC_EJEC").alias("sec_ejec")).where(F.col("sec_ejec").isNotNull()).distinct()
    numbered, _ = S.dense_ids(codes, ["sec_ejec"], "id")
    return numbered


def dimension_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the four dimensions, from one scan of the ledger's natural keys."""
    bronze = load_bronze(spark, data_dir)
    entries = F.array(
        *[
            F.struct(F.lit(d.name).alias("dim"), F.to_json(F.struct(*[F.col(s) for s in d.source_keys])).alias("k"))
            for d in S.DIMENSIONS
        ]
    )
    keys = bronze.select(F.inline(entries)).distinct()
    names = {"institution": "n_institucion", "geography": "n_geografia", "classifier": "n_clasificador", "programme": "n_programa"}
    return keys.agg(*[F.count_if(F.col("dim") == d).alias(n) for d, n in names.items()])


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the four dimensions and the fact; returns the fact."""
    return build_star(spark, load_bronze(spark, data_dir)).fact


def totals_by_metric_year(fact: DataFrame) -> DataFrame:
    """Rows and amount of a built fact per metric and year."""
    return fact.groupBy("tipo_monto", "anio").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("monto").cast(A.TOTAL_TYPE).alias("total")
    )


def fact_totals_by_metric_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and total its fact per metric and year."""
    return totals_by_metric_year(build_star(spark, load_bronze(spark, data_dir)).fact)


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact ids with no row in their dimension (empty for a consistent build)."""
    star = build_star(spark, load_bronze(spark, data_dir))
    return S.foreign_key_violations(star.fact, star.dims)


# Bronze against fact reconciliation: (label, metric, year).
RECONCILED_CELLS = (
    ("Reconciliación PIA 2024", "PIA", 2024),
    ("Reconciliación PIM 2024", "PIM", 2024),
    ("Reconciliación DEV 2024", "DEVENGADO", 2024),
    ("Reconciliación PIA 2025", "PIA", 2025),
    ("Reconciliación PIM 2025", "PIM", 2025),
    ("Reconciliación DEV 2025", "DEVENGADO", 2025),
)


def reconcile_fact(bronze: DataFrame, fact: DataFrame, cells_=RECONCILED_CELLS) -> DataFrame:
    """Six rows: bronze wide total against fact total, difference, percentage and status."""
    wide = wide_totals(bronze, [f"{m.lower()}_{y}" for _, m, y in cells_], prefix="bronze_")
    gold = fact.agg(
        *[
            F.sum(F.when((F.col("anio") == y) & (F.col("tipo_monto") == m), F.col("monto")))
            .cast(A.TOTAL_TYPE)
            .alias(f"gold_{m.lower()}_{y}")
            for _, m, y in cells_
        ]
    )
    pairs = [(label, f"bronze_{m.lower()}_{y}", f"gold_{m.lower()}_{y}") for label, m, y in cells_]
    rows = pair_rows(one_row([wide, gold]), pairs, "total_bronze", "total_gold")
    a, b = F.col("total_bronze"), F.col("total_gold")
    diff = F.abs(a - b)
    status = (
        F.when(a.isNull() | b.isNull(), "REVIEW")
        .when(diff < F.lit(0.01), "EXACT")
        .when((a != 0) & ((a < 0) | (diff * 100000 < a)), "IMMATERIAL")
        .otherwise("REVIEW")
    )
    return rows.select(
        "validation",
        "total_bronze",
        "total_gold",
        diff.cast(A.TOTAL_TYPE).alias("abs_diff"),
        error_percentage(a, b, 10).alias("error_percentage"),
        status.alias("audit_status"),
    )


def fact_reconciliation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze wide totals against fact totals for PIA, PIM and DEVENGADO in 2024 and 2025."""
    bronze = load_bronze(spark, data_dir)
    star = build_star(spark, bronze)
    return reconcile_fact(bronze, star.fact)


def fact_load_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where money goes missing between ledger and fact: cells and amounts per measure, year and reason.

    Candidates are first reduced to one row per publisher id, whose first cell is what the fact keeps.
    The aggregate's buffers hold numbers only, so Spark hashes the cells instead of sorting them.
    """
    bronze = load_bronze(spark, data_dir)
    amounts = amount_columns(bronze)
    # The columns of one metric and year, by their order: the first ones, the second ones and so on.
    columns: dict[tuple[str, int], list[int]] = {}
    for i, m in enumerate(measure_columns(amounts, "first_token")):
        columns.setdefault((m.metric, m.year), []).append(i)
    places = [[i for i in place if i is not None] for place in zip_longest(*columns.values())]
    least = [F.min(F.when(F.col("ordinal").isin(place), F.col("monto"))) for place in places]
    placed = F.lit(True)
    for key in sorted({c for d in S.DIMENSIONS for c in d.source_keys}):
        placed = placed & F.col(key).isNotNull()
    rows = bronze.select("key_value", placed.alias("placed"), *amounts)
    outcome = (
        F.when(F.col("is_junk"), "junk")
        .when(F.col("monto") < 0, "negative")
        .when(F.col("key_value").isNull(), "null key")
        .when(~F.col("placed"), "no dimension")
        .otherwise("candidate")
    )
    found = cells(rows, amounts, ["key_value", "placed"], "first_token", non_zero_cell).withColumn("outcome", outcome)
    candidate = F.col("outcome") == "candidate"
    by_id = found.groupBy("tipo_monto", "anio", "outcome", F.when(candidate, F.col("key_value")).alias("id")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("monto").alias("amount"), F.coalesce(*least).alias("first")
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(A.TOTAL_TYPE)
    return by_id.groupBy("tipo_monto", "anio", "outcome").agg(
        F.sum("n").alias("n_cells"),
        total("amount").alias("amount"),
        F.count("id").alias("fact_rows"),
        total(F.when(candidate, F.col("first"))).alias("fact_amount"),
    )
