"""Data-dictionary files stored as a table of lines: delimiter sniffing, parsing and cleanup.

A file's delimiter is found from its header line by one aggregate over the lines table, then
every line is parsed with ``from_csv`` for its file's delimiter. The four candidate delimiters are
fixed, so the choice is a ``CASE`` over four parsers: no file is read on the driver and no
per-row Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Candidate delimiters, in the order used to break ties between equally frequent ones.
DELIMITERS = (",", ";", "|", "\t")
BYTE_ORDER_MARK = "\ufeff"


def without_bom(line: Column) -> Column:
    return F.regexp_replace(line, f"^{BYTE_ORDER_MARK}", "")


def _count(line: Column, d: str) -> Column:
    return F.size(F.split(line, "\\" + d if d in "|" else d)) - 1


def headers(lines: DataFrame, file_col: str = "file_name", no_col: str = "line_no", line_col: str = "line") -> DataFrame:
    """Per file: the first non-empty line (byte-order mark removed), its number and delimiter."""
    text = lines.select(file_col, no_col, without_bom(F.col(line_col)).alias("_line")).where(F.col("_line") != "")
    first = text.groupBy(file_col).agg(F.min_by(F.struct(no_col, "_line"), F.col(no_col)).alias("h"))
    first = first.select(file_col, F.col(f"h.{no_col}").alias("header_no"), F.col("h._line").alias("header"))
    counts = [F.struct(_count(F.col("header"), d).alias("n"), F.lit(-i).alias("tie"), F.lit(d).alias("d")) for i, d in enumerate(DELIMITERS)]
    best = F.array_max(F.array(*counts))
    return first.withColumn("delimiter", F.when(best["n"] > 0, best["d"]).otherwise(F.lit(DELIMITERS[0])))


def parse_fields(line: Column, delimiter: Column, width: int) -> Column:
    """The line's fields (quotes removed, doubled quotes undone, empty as NULL) as an array of ``width``."""
    fields = ", ".join(f"f{i} string" for i in range(width))
    options = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    parsed = F.lit(None)
    for d in reversed(DELIMITERS):
        p = F.from_csv(line, fields, {**options, "sep": d})
        parsed = F.when(delimiter == d, p).otherwise(parsed)
    return F.array(*[parsed[f"f{i}"] for i in range(width)])


def data_lines(lines: DataFrame, file_col: str = "file_name", no_col: str = "line_no", line_col: str = "line") -> DataFrame:
    """Non-empty lines after each file's header, with as many parsed fields as the widest header has.

    The headers table holds one row per file; adaptive execution broadcasts it when its measured
    size is small.
    """
    h = headers(lines, file_col, no_col, line_col)
    width = h.agg(F.max(F.greatest(*[_count(F.col("header"), d) for d in DELIMITERS]))).first()[0] or 0
    joined = lines.join(h.select(file_col, "header_no", "delimiter"), file_col)
    body = joined.where((F.col(no_col) > F.col("header_no")) & (without_bom(F.col(line_col)) != ""))
    return body.select(file_col, no_col, parse_fields(without_bom(F.col(line_col)), F.col("delimiter"), width + 1).alias("fields"))


def header_fields(lines: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Each header split on its delimiter without quote handling: (file, position, field)."""
    h = headers(lines, file_col)
    split = F.split(F.col("header"), F.concat(F.lit("\\Q"), F.col("delimiter"), F.lit("\\E")))
    return h.select(file_col, F.posexplode(split).alias("pos", "source_name")).select(
        file_col, (F.col("pos") + 1).cast("int").alias("position"), "source_name"
    )


def named_columns(lines: DataFrame, names, file_col: str = "file_name", no_col: str = "line_no") -> DataFrame:
    """Data lines projected onto header names (header quotes and outer spaces removed)."""
    hf = header_fields(lines, file_col).select(
        file_col, "position", F.trim(F.replace(F.col("source_name"), F.lit('"'), F.lit(""))).alias("name")
    )
    positions = hf.groupBy(file_col).agg(
        *[F.min(F.when(F.col("name") == n, F.col("position"))).alias(f"_pos_{n}") for n in names]
    )
    body = data_lines(lines, file_col, no_col).join(positions, file_col)
    return body.select(
        file_col,
        no_col,
        *[F.get("fields", F.col(f"_pos_{n}") - 1).alias(n) for n in names],
    )
