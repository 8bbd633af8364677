"""CSV records whose quoted values hold line breaks, found by many tasks in each file.

A line break ends a record only if an even number of quotes came before it. Spark hands out a file in
pieces of whole lines. The quotes of each piece are counted first; the running count tells which pieces
begin inside a value. With that known, all pieces are read independently, and only records that reach
over the end of a piece are put together afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_PARTS = "file long, piece long, whole boolean, begins boolean, text binary"


def _lines(spark: SparkSession, paths) -> DataFrame:
    """Every line with the file and piece it is from, and whether its number of quotes is odd."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return spark.read.option("lineSep", "\n").text(paths).select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("piece"),
        (quotes % 2).alias("odd"),
        F.col("value").cast("binary").alias("text"),
    )


def breaks_in_values(spark: SparkSession, paths) -> bool:
    """Whether any quoted value holds a line break. Stops at the first one found."""
    text = F.col("text").cast("string")
    return not _lines(spark, paths).filter((F.col("odd") == 1) | text.rlike(r"(?s)\r.")).isEmpty()


def _join_lines(within: set[tuple[int, int]]) -> Callable:
    """Records that lie in one piece, without the header, and a piece's share of those that do not.

    ``within`` has the pieces that begin inside a quoted value.
    """

    def made(of: tuple[int, int], texts: list[bytes], whole: bool, begins: bool = True) -> pa.RecordBatch:
        n = len(texts)
        columns = [pa.array([x] * n, pa.int64()) for x in of] + [pa.array([x] * n, pa.bool_()) for x in (whole, begins)]
        return pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.binary())], [c.split()[0] for c in _PARTS.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, inside, header, begun, begins = None, False, False, [], True
        for batch in batches:
            files, pieces = batch.column("file").to_numpy(), batch.column("piece").to_numpy()
            cuts = np.flatnonzero((np.diff(files) != 0) | (np.diff(pieces) != 0)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(batch)]):
                if low == high:
                    continue
                of = int(files[low]), int(pieces[low])
                if of != current:
                    if begun:
                        yield made(current, [b"\n".join(begun)], False, begins)
                    current, inside, header = of, of in within, of[1] == 0
                    begun, begins = [], not inside
                part = batch.slice(low, high - low)
                odd = part.column("odd").to_numpy() == 1
                after = (np.cumsum(odd) + inside) % 2 == 1
                before = after ^ odd
                single = ~before & ~odd
                if header and single[0]:
                    single[0] = header = False
                    before[0] = odd[0] = False
                    rest = np.flatnonzero(before | odd)
                else:
                    rest = np.flatnonzero(~single)
                texts = part.column("text")
                yield made(of, texts.filter(pa.array(single)).to_pylist(), True)
                records = []
                for i in rest:
                    begun.append(texts[int(i)].as_py())
                    if after[i]:
                        continue
                    if not begins:
                        yield made(of, [b"\n".join(begun)], False, False)
                    elif not header:
                        records.append(b"\n".join(begun))
                    begun, begins, header = [], True, False
                yield made(of, records, True)
                inside = bool(after[-1])
        if begun:
            yield made(current, [b"\n".join(begun)], False, begins)

    return run


def read_records(spark: SparkSession, paths) -> DataFrame:
    """``record``: the text of each record but the headers, line breaks within values included.

    Quotes must occur in quoted values only, doubled there, as writers of CSV do. One row per piece
    that a record reaches over reaches the driver.
    """
    lines = _lines(spark, paths)
    counted = lines.groupBy("file", "piece").agg((F.sum("odd") % 2).alias("odd"))
    so_far = F.sum("odd").over(Window.partitionBy("file").orderBy("piece")) % 2
    ends = counted.withColumn("after", so_far).withColumn("before", (F.col("after") + F.col("odd")) % 2)
    open_ends = ends.filter("before = 1 or after = 1").collect()
    parts = lines.mapInArrow(_join_lines({(r.file, r.piece) for r in open_ends if r.before}), _PARTS)
    records = parts.filter("whole").select(F.col("text").cast("string").alias("record"))
    if open_ends:
        order = Window.partitionBy("file").orderBy("piece", "begins")
        shares = parts.filter("not whole").withColumn("nth", F.sum(F.col("begins").cast("int")).over(order))
        together = F.sort_array(F.collect_list(F.struct("piece", "begins", F.col("text").cast("string").alias("text"))))
        joined = shares.groupBy("file", "nth").agg(together.alias("shares"))
        records = records.union(joined.select(F.array_join("shares.text", "\n")))
    return records
