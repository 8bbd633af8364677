"""Star schema operators: dimensions with dense ids, lookups, first-wins loads and key checks.

Dense ids are numbered without a global window (which would move the whole table into one
task): the keys are range-partitioned and sorted, each partition counts its rows, and a row's id
is its partition's offset plus its position inside the partition. The offsets are a small table with
one row per partition.

Dimension lookups are plain joins: Spark broadcasts a dimension only where its measured size is small.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_ledger.operators.profile import distinct_on
from spark_ledger.session import work_root


@dataclass(frozen=True)
class Dimension:
    """A dimension: natural key columns, label columns (source name, output name) and its id."""

    name: str
    keys: tuple[tuple[str, str], ...]
    labels: tuple[tuple[str, str], ...]
    id_name: str
    output: tuple[str, ...]

    @property
    def source_keys(self) -> list[str]:
        return [s for s, _ in self.keys]

    @property
    def key_names(self) -> list[str]:
        return [o for _, o in self.keys]


# The four dimensions of the ledger, over bronze (snake-case) column names.
INSTITUTION = Dimension(
    "institution",
    (("sec_ejec", "sec_ejec"), ("ejecutora", "ejecutora")),
    (
        ("ejecutora_nombre", "ejecutora_nombre"),
        ("nivel_gobierno_nombre", "nivel_gobierno_nombre"),
        ("sector_nombre", "sector_nombre"),
        ("pliego_nombre", "pliego_nombre"),
    ),
    "id_institucion",
    ("sec_ejec", "ejecutora", "ejecutora_nombre", "nivel_gobierno_nombre", "sector_nombre", "pliego_nombre", "id_institucion"),
)
GEOGRAPHY = Dimension(
    "geography",
    (("departamento_ejecutora", "dpto_cod"), ("provincia_ejecutora", "prov_cod"), ("distrito_ejecutora", "dist_cod")),
    (
        ("departamento_ejecutora_nombre", "dpto_nom"),
        ("provincia_ejecutora_nombre", "prov_nom"),
        ("distrito_ejecutora_nombre", "dist_nom"),
    ),
    "id_geografia",
    ("dpto_cod", "dpto_nom", "prov_cod", "prov_nom", "dist_cod", "dist_nom", "id_geografia"),
)
CLASSIFIER = Dimension(
    "classifier",
    (("generica", "generica"), ("especifica_det", "especifica_det")),
    (
        ("generica_nombre", "generica_nombre"),
        ("especifica_det_nombre", "especifica_det_nombre"),
        ("categ_gasto_nombre", "categoria_gasto_nombre"),
    ),
    "id_clasificador",
    ("generica", "generica_nombre", "especifica_det", "especifica_det_nombre", "categoria_gasto_nombre", "id_clasificador"),
)
PROGRAMME = Dimension(
    "programme",
    (("componente", "actividad_cod"),),
    (
        ("componente_nombre", "actividad_nom"),
        ("act_proy_nombre", "producto_proyecto_nombre"),
        ("programa_ppto_nombre", "programa_ppto_nombre"),
    ),
    "id_programa",
    ("actividad_cod", "actividad_nom", "producto_proyecto_nombre", "programa_ppto_nombre", "id_programa"),
)
DIMENSIONS = (INSTITUTION, GEOGRAPHY, CLASSIFIER, PROGRAMME)


def dense_ids(df: DataFrame, order_cols, id_name: str, partitions: int | None = None,
              group: str | None = None) -> tuple[DataFrame, dict]:
    """Number rows 1..n in ascending order of ``order_cols`` (code points, NULL last).

    With ``group``, numbering restarts at 1 for each value of that column. Returns the numbered
    frame (lineage cut by a reliable checkpoint, so every pass sees the same partitioning) and
the row count per group (key ``None`` without a group). Offsets are a table with a row for each
    partition and group, so the plan stays as short with many partitions as with few.
    """
    spark = df.sparkSession
    work_root(spark)
    keys = ([group] if group else []) + list(order_cols)
    order = [F.col(c).asc_nulls_last() for c in keys]
    # Without a partition count, adaptive execution sizes the range exchange by data volume.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = ranged.sortWithinPartitions(*order)
    g = F.col(group) if group else F.lit(None).cast("string")
    tagged = ranged.select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_pos"), g.alias("_g"))
    tagged = tagged.checkpoint(eager=True)
    stretches = tagged.groupBy("_pid", "_g").agg(F.count("*").alias("n"), F.min("_pos").alias("first"))
    earlier = stretches.select(F.col("_pid").alias("_q"), F.col("_g").alias("_k"), F.col("n").alias("_m"))
    ahead = F.col("_g").eqNullSafe(F.col("_k")) & (F.col("_q") < F.col("_pid"))
    before = F.coalesce(F.sum("_m"), F.lit(0))
    offsets = stretches.join(earlier, ahead, "left").groupBy(F.col("_pid").alias("_p"), F.col("_g").alias("_h")).agg(
        (before - F.min("first") + 1).alias("_offset")
    )
    # Sorted rows give at most one stretch for each partition and one for each group.
    same = (F.col("_pid") == F.col("_p")) & F.col("_g").eqNullSafe(F.col("_h"))
    position = F.col("_offset") + F.col("_pos")
    numbered = tagged.join(F.broadcast(offsets), same).select(*df.columns, position.cast("int").alias(id_name))
    per_group = {r["_g"]: r["n"] for r in stretches.groupBy("_g").agg(F.sum("n").alias("n")).collect()}
    return numbered, per_group


def dimension_entries(bronze: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """All dimensions' (name, key parts, labels) of every row from one scan, padded to a common
    width, then one row per dimension and key with labels from one row of that key."""
    width_k = max(len(d.keys) for d in dimensions)
    width_l = max(len(d.labels) for d in dimensions)
    none = F.lit(None).cast("string")
    structs = []
    for d in dimensions:
        ks = [F.col(s) for s in d.source_keys] + [none] * (width_k - len(d.keys))
        ls = [F.col(s) for s, _ in d.labels] + [none] * (width_l - len(d.labels))
        structs.append(
            F.struct(
                F.lit(d.name).alias("dim"),
                *[k.alias(f"k{i}") for i, k in enumerate(ks)],
                *[v.alias(f"l{i}") for i, v in enumerate(ls)],
            )
        )
    entries = bronze.select(F.inline(F.array(*structs)))
    return distinct_on(entries, ["dim", *[f"k{i}" for i in range(width_k)]])


def build_dimensions(bronze: DataFrame, dimensions=DIMENSIONS) -> tuple[DataFrame, dict]:
    """Every dimension numbered in one pass: one aggregate, one range numbering restarting per
    dimension. Returns the combined table (``dim``, ``k*``, ``l*``, ``id``) and sizes by name."""
    entries = dimension_entries(bronze, dimensions)
    keys = [c for c in entries.columns if c.startswith("k")]
    return dense_ids(entries, keys, "id", group="dim")


def dimension_view(combined: DataFrame, dim: Dimension) -> DataFrame:
    """One dimension's table, with its own column names, out of the combined table."""
    cols = [F.col(f"k{i}").alias(o) for i, (_, o) in enumerate(dim.keys)]
    cols += [F.col(f"l{i}").alias(o) for i, (_, o) in enumerate(dim.labels)]
    cols.append(F.col("id").alias(dim.id_name))
    return combined.where(F.col("dim") == dim.name).select(*cols).select(*dim.output)


def star_lookup(rows: DataFrame, dims: dict[str, tuple[DataFrame, int]], dimensions=DIMENSIONS) -> DataFrame:
    """Attach each dimension's id by plain equality on its natural key; rows with a NULL key part
    or no match drop out (inner joins)."""
    out = rows
    for dim in dimensions:
        table, n = dims[dim.name]
        right = table.select(*[F.col(o).alias(f"_{dim.name}_{o}") for o in dim.key_names], dim.id_name)
        cond = None
        for s, o in dim.keys:
            c = out[s] == right[f"_{dim.name}_{o}"]
            cond = c if cond is None else cond & c
        out = out.join(right, cond, "inner").drop(*[f"_{dim.name}_{o}" for o in dim.key_names])
    return out


def match_flags(rows: DataFrame, checks) -> DataFrame:
    """For each (name, key pairs, dimension table, size): a flag telling whether the row finds a
    dimension row. Left joins against distinct dimension keys, so no row is duplicated."""
    out = rows
    for name, pairs, table, n in checks:
        right = table.select(*[F.col(o).alias(f"_{name}_{o}") for _, o in pairs]).distinct()
        right = right.withColumn(f"_hit_{name}", F.lit(True))
        cond = None
        for s, o in pairs:
            c = out[s] == right[f"_{name}_{o}"]
            cond = c if cond is None else cond & c
        out = out.join(right, cond, "left").drop(*[f"_{name}_{o}" for _, o in pairs])
        out = out.withColumn(f"_hit_{name}", F.coalesce(F.col(f"_hit_{name}"), F.lit(False)))
    return out


def first_wins(df: DataFrame, key: str, order_by) -> DataFrame:
    """One row per key: the first under ``order_by``, ties broken by the whole row."""
    return distinct_on(df, [key], order_by)


def insert_if_absent(target: DataFrame, incoming: DataFrame, key: str, order_by) -> DataFrame:
    """Rows of ``incoming`` to append: first per key, and only keys absent from ``target``."""
    firsts = first_wins(incoming, key, order_by)
    return firsts.join(target.select(key), key, "left_anti")


def primary_key_violations(df: DataFrame, keys) -> DataFrame:
    """Key values that are NULL in some part or occur more than once, with their count."""
    null_part = F.lit(False)
    for k in keys:
        null_part = null_part | F.col(k).isNull()
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"), F.max(null_part).alias("_null"))
    return counts.where((F.col("count") > 1) | F.col("_null")).drop("_null")


def foreign_key_violations(fact: DataFrame, dims: dict[str, tuple[DataFrame, int]], dimensions=DIMENSIONS) -> DataFrame:
    """(dimension, id, n_rows) for non-NULL fact ids missing from their dimension.

    The fact is first counted per id, so only distinct ids meet the dimensions.
    """
    ids = F.array(*[F.struct(F.lit(d.name).alias("dimension"), F.col(d.id_name).cast("int").alias("id")) for d in dimensions])
    used = fact.select(F.inline(ids)).where("id is not null").groupBy("dimension", "id").agg(F.count(F.lit(1)).alias("n_rows"))
    known = None
    for d in dimensions:
        own = dims[d.name][0].select(F.lit(d.name).alias("dimension"), F.col(d.id_name).cast("int").alias("id"))
        known = own if known is None else known.unionByName(own)
    return used.join(known, ["dimension", "id"], "left_anti")
