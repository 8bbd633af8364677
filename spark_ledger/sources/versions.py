"""Tables that change in one step: data goes to a new folder, then an entry in a log makes it count.

A table's folder holds ``log`` and a folder for each write. Readers follow the log, so they see the whole
of a write or nothing of it, and one who began earlier finishes on the rows that were there. What a failed
write leaves is in no entry. Folders of replaced rows stay until someone who knows their readers
deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.utils import AnalysisException

_ENTRY = "number long, folder string, replaces boolean, sources array<string>"


def committed(spark: SparkSession, path: str) -> list[Row]:
    """The log entries whose rows the table has now, in order; none if there is no table yet."""
    try:
        entries = spark.read.schema(_ENTRY).json(f"{path}/log").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    entries.sort(key=lambda entry: (entry.number, entry.folder))
    starts = [i for i, entry in enumerate(entries) if entry.replaces]
    return entries[starts[-1] :] if starts else entries


def commit(rows: DataFrame, path: str, replaces: bool, sources: list[str] | None = None) -> DataFrame:
    """Write the rows as all of the table, or as more of it, and return the table.

    ``sources`` names what the rows came from. One writer at a time may change a table.
    """
    spark, folder = rows.sparkSession, f"data-{uuid.uuid4().hex}"
    before = committed(spark, path)
    rows.write.parquet(f"{path}/{folder}")
    entry = (before[-1].number + 1 if before else 0, folder, replaces, sources or [])
    spark.createDataFrame([entry], _ENTRY).coalesce(1).write.mode("append").json(f"{path}/log")
    return open_table(spark, path)


def open_table(spark: SparkSession, path: str) -> DataFrame:
    """The rows that the table has now; later changes do not reach this DataFrame."""
    entries = committed(spark, path)
    if not entries:
        raise FileNotFoundError(f"no table in {path}")
    return spark.read.parquet(*(f"{path}/{entry.folder}" for entry in entries))
