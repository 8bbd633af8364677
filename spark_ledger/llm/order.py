"""Range splitters and running totals for orders that no single task could hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sampled keys per range; the share of a range then varies by about one part in sixteen.
SAMPLES_PER_RANGE = 256


def weighted_splitters(rows: DataFrame, key: str, size: str, n_ranges: int) -> list[int]:
    """Keys that cut the rows into about ``n_ranges`` ranges of near-equal total size.

    A row enters the sample in proportion to its size, by a hash of its key, so that the same
    rows give the same splitters however they are partitioned. The sample holds about
    ``n_ranges * SAMPLES_PER_RANGE`` keys at any input size.
    """
    total = rows.agg(F.sum(size)).first()[0] or 0
    if n_ranges < 2 or not total:
        return []
    step = total / (n_ranges * SAMPLES_PER_RANGE)
    chance = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 32)) / float(1 << 32)
    sample = rows.select(key, F.floor(F.col(size) / step + chance).alias("copies")).filter("copies > 0")
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    cuts = sample.agg(F.percentile(F.col(key), quantiles, F.col("copies"))).first()[0] or []
    return sorted({int(x) for x in cuts})


def range_of(key: Column, splitters: Sequence[int]) -> Column:
    """How many splitters are at or below the key, by binary search."""
    if not splitters:
        return F.lit(0)
    cuts = F.lit(list(splitters)).cast("array<bigint>")
    steps = F.lit([1 << i for i in reversed(range(len(splitters).bit_length()))])
    return F.aggregate(
        steps,
        F.lit(0),
        lambda at, step: F.when(F.get(cuts, at + step - 1) <= key, at + step).otherwise(at),
    )


def running_totals(
    rows: DataFrame, within: list[str], cells: list[str], order: list[str], totals: dict[str, str]
) -> DataFrame:
    """Add, for each ``new: value`` of ``totals``, the sum of ``value`` over all earlier rows.

    Rows are ordered by ``cells`` and then ``order``, separately for each ``within``. Only one cell
    is sorted in a task; the sums of whole cells are carried over in a table with a row per cell.
    No column of ``within`` or ``cells`` may be null.
    """
    keys = [*within, *cells]
    earlier_rows = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier_cells = Window.partitionBy(*within).orderBy(*cells).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys).agg(*(F.sum(v).alias(f"{new}_cell") for new, v in totals.items()))
    offsets = sums.select(
        *keys, *(F.coalesce(F.sum(f"{new}_cell").over(earlier_cells), F.lit(0)).alias(f"{new}_cell") for new in totals)
    )
    inside = rows.withColumns({new: F.coalesce(F.sum(v).over(earlier_rows), F.lit(0)) for new, v in totals.items()})
    summed = inside.join(offsets, keys)
    return summed.withColumns({new: F.col(new) + F.col(f"{new}_cell") for new in totals}).drop(
        *(f"{new}_cell" for new in totals)
    )


def square_root_cells(n_rows: int) -> int:
    """Cells for ``running_totals`` such that cells and rows per cell grow alike."""
    return max(1, round(n_rows**0.5))
