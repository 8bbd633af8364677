"""Profiling: junk amounts, repeated keys, the grain of the extract, label conflicts.

Repeated-key work never collects a key's rows: counts use map-side partial aggregation, so a
key holding a third of the table costs one row per task before the shuffle, and rows of
repeated keys are found with a semi-join that adaptive execution splits when a key is skewed.
Top-k keys are a ``TakeOrderedAndProject`` whose k rows are broadcast, a proven size bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spark_ledger.functions import amounts as A
from spark_ledger.functions.text import clean_label

#: Bits that mark keys which may repeat: 32 MB sent to each executor, whatever the table's size.
MARKED_BITS = 1 << 28


def junk_profile(df: DataFrame, cols) -> DataFrame:
    """One row: total rows and, per column, non-NULL cells that are not plain decimal text."""
    return df.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count_if(A.is_profile_junk(F.col(c))).alias(f"junk_{c.lower()}") for c in cols],
    )


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value (NULL forms one group)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def duplicate_keys(df: DataFrame, key: str, count_name: str = "repeticiones") -> DataFrame:
    """Keys seen more than once with their row count; NULL forms a group."""
    return key_counts(df, key).where(F.col("count") > 1).withColumnRenamed("count", count_name)


def repeated_key_values(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-NULL key values occurring in more than one row."""
    return duplicate_keys(df.where(F.col(key).isNotNull()), key).select(key)


def duplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """All rows whose non-NULL key occurs more than once, copies kept."""
    return df.join(repeated_key_values(df, key), key, "left_semi")


def part_by_repeats(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows whose key occurs once, and all other rows; NULL counts as a key.

    Wide rows of single keys then need no shuffle. The keys' hashes are counted, and each repeated hash sets
    one of a fixed number of bits, by which every row is judged in place. So the second part holds
    every row of a repeated key, and a few single ones that share a bit with them.
    """
    digest = lambda: F.pmod(F.xxhash64(key), F.lit(MARKED_BITS))
    hashes = df.select(F.xxhash64(key).alias("h")).groupBy("h").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    bit = F.pmod("h", F.lit(MARKED_BITS))
    marks = hashes.groupBy(F.bitmap_bucket_number(bit).alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_marks")
    )
    position = F.bitmap_bit_position(digest()).cast("int")
    byte = F.substring("_marks", F.shiftright(position, 3) + 1, F.lit(1))
    marked = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), position % 8) == 1
    judged = df.join(F.broadcast(marks), F.bitmap_bucket_number(digest()) == F.col("_bucket"), "left")
    judged = judged.select(*df.columns, F.coalesce(marked, F.lit(False)).alias("_repeats"))
    return judged.where("not _repeats").drop("_repeats"), judged.where("_repeats").drop("_repeats")


def top_duplicate_keys(df: DataFrame, key: str, k: int = 5) -> DataFrame:
    """The k most repeated non-NULL keys, ties broken by key; with ``rank`` from 1."""
    counts = key_counts(df.where(F.col(key).isNotNull()), key).where(F.col("count") > 1)
    top = counts.orderBy(F.desc("count"), F.asc(key)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("count"), F.asc(key)))
    return top.select(rank.cast("int").alias("rank"), key, "count")


def granularity_clash(df: DataFrame, key: str, attrs, k: int = 5, count_name: str = "repeticiones_id") -> DataFrame:
    """Every row of the k most repeated keys with chosen attributes and the key's row count."""
    top = top_duplicate_keys(df, key, k).select(key, F.col("count").alias(count_name))
    return df.join(F.broadcast(top), key, "inner").select(key, *attrs, count_name)


def clash_order(key: str, sort_col: str) -> list[Column]:
    """Presentation order of the clash listing: key, then the text amount descending, NULL first."""
    return [F.asc(key), F.col(sort_col).desc_nulls_first()]


def preview(df: DataFrame, n: int, order_by) -> DataFrame:
    """The first n rows under an explicit order."""
    return df.orderBy(*order_by).limit(n)


def first_duplicate_rows(df: DataFrame, key: str, n: int) -> DataFrame:
    """The first n rows of repeated keys by all columns in table order, ascending with NULL first.

    The columns up to the key decide which rows can be among them, so only those columns are shuffled.
    """
    order = [F.col(c).asc_nulls_first() for c in df.columns]
    lead = df.columns[: df.columns.index(key) + 1]
    first = preview(duplicate_rows(df.select(*lead), key).select(*lead), n, order[: len(lead)]).distinct()
    first = first.toDF(*[f"_first_{c}" for c in lead])
    same = F.lit(True)
    for c in lead:
        same = same & df[c].eqNullSafe(first[f"_first_{c}"])
    return preview(df.join(F.broadcast(first), same, "left_semi"), n, order)


def attribute_spread(rows: DataFrame, key: str, attrs: dict[str, str]) -> DataFrame:
    """Exact distinct counts of attributes over rows whose non-NULL key repeats among them.

    ``attrs`` maps output name to column; the key's own distinct count is included by naming it.
    """
    dup = duplicate_rows(rows.select(key, *set(attrs.values()) - {key}), key)
    return dup.agg(*[F.count_distinct(F.col(c)).alias(name) for name, c in attrs.items()])


def label_conflicts(df: DataFrame, checks: dict[str, tuple[str, ...]]) -> DataFrame:
    """Codes published with more than one cleaned label, over several label columns in one scan.

    ``checks`` maps a label column to the code columns that key it. The code is the key parts
    joined with ``|``; rows with a NULL key part or a NULL label are ignored. Distinct
    (label column, code, label) triples are formed first, so a code's label list is bounded by
    its distinct labels, never by its row count.
    """
    entries = []
    for label_col, key_cols in checks.items():
        key_ok = F.lit(True)
        for k in key_cols:
            key_ok = key_ok & F.col(k).isNotNull()
        entries.append(
            F.when(
                key_ok & F.col(label_col).isNotNull(),
                F.struct(
                    F.lit(label_col).alias("label_column"),
                    F.concat_ws("|", *[F.col(k) for k in key_cols]).alias("code"),
                    clean_label(F.col(label_col)).alias("label"),
                ),
            )
        )
    triples = df.select(F.inline(F.array_compact(F.array(*entries)))).distinct()
    grouped = triples.groupBy("label_column", "code").agg(F.array_sort(F.collect_list("label")).alias("labels"))
    return grouped.select("label_column", "code", F.size("labels").cast("int").alias("n_labels"), "labels").where(
        F.col("n_labels") > 1
    )


def exact_copies(df: DataFrame) -> DataFrame:
    """Groups of rows equal in every column (NULL equal to NULL) with more than one member.

    Only rows whose hash repeats are grouped by all their columns.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    suspects = hashed.join(repeated, "_hash", "left_semi").drop("_hash")
    return suspects.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def distinct_on(df: DataFrame, keys, order_by=None, descending: bool = False) -> DataFrame:
    """One whole row per key (NULL keys form a group).

    With ``order_by`` (plain value columns) the first row in that order wins, or the last with
    ``descending``; ties and the no-order case go to the smallest (largest) whole row. Both are
    aggregates with map-side partial results, so a skewed key never gathers in one task and the
    choice does not depend on how the input is partitioned. Columns that ``order_by`` names are moved once.
    """
    keys = list(keys)
    order_by = list(order_by or [])
    order = [(F.col(c) if isinstance(c, str) else c).alias(f"_{i}") for i, c in enumerate(order_by)]
    places = {c: f"_first._{i}" for i, c in enumerate(order_by) if isinstance(c, str)}
    rest = [c for c in df.columns if c not in keys and c not in places]
    by = F.struct(*order, F.struct(*[F.col(c) for c in rest]).alias("_row")) if rest else F.struct(*order)
    picked = F.max(by) if descending else F.min(by)
    places |= {c: f"_first._row.`{c}`" for c in rest}
    out = df.groupBy(*keys).agg(picked.alias("_first"))
    return out.select(*[F.col(c) if c in keys else F.col(places[c]).alias(c) for c in df.columns])
