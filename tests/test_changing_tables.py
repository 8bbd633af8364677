"""Tables that are replaced, loaded in batches or filled key by key."""

import contextlib
import io

import pytest

from spark_ledger.plans.star import FACT_COLUMNS, load_fact_resumable
from spark_ledger.session import prepare
from spark_ledger.sources.csv import csv_sink, load_batches, read_text_csv
from spark_ledger.sources.versions import committed, open_table
from spark_ledger.streaming import jobs


def values(frame):
    return sorted(r[0] for r in frame.collect())


def test_stopped_load_goes_on(spark, tmp_path):
    """Thirty files in batches; the reader fails in the third batch, and the next run reads only what is left."""
    for i in range(30):
        (tmp_path / f"f{i:02}.csv").write_text(f"K\n{i:02}\n")
    read, table = [], str(tmp_path / "table")

    def reader(session, paths):
        read.append(len(paths))
        if len(read) == 3:
            raise InterruptedError
        return read_text_csv(session, paths)

    files = [str(tmp_path / f"f{i:02}.csv") for i in range(30)]
    with pytest.raises(InterruptedError):
        load_batches(spark, files, table, reader, batch_bytes=50)
    assert len(open_table(spark, table).collect()) == sum(read[:2])
    loaded = load_batches(spark, files, table, reader, batch_bytes=1 << 20)
    assert values(loaded) == [f"{i:02}" for i in range(30)] and read[3:] == [30 - sum(read[:2])]
    load_batches(spark, files, table, reader)
    assert len(read) == 4
    assert values(load_batches(spark, files[:2], table, reader)) == ["00", "01"] and len(committed(spark, table)) == 1
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load_batches(spark, [*files, str(tmp_path / "gone.csv")], table, reader)
    assert values(open_table(spark, table)) == ["00", "01"]


def test_fact_load_with_another_number_of_batches(spark, tmp_path):
    """Keys that came with the first load are not inserted again by a load in other batches."""
    ids = ", ".join(f"1 AS {c}" for c in FACT_COLUMNS if c.startswith("id_"))
    rows = spark.sql(
        f"SELECT concat('k', id % 30) AS fact_key, 'K' AS key_value, {ids}, 2024 AS anio, 'PIA' AS tipo_monto, "
        "cast(id AS decimal(18,2)) AS monto, cast(id AS int) AS ordinal FROM range(60)"
    )
    target = str(tmp_path / "fact")
    load_fact_resumable(spark, rows, target, n_batches=4, stop_after=2)
    fact = load_fact_resumable(spark, rows, target, n_batches=3)
    assert sorted(r.fact_key for r in fact.collect()) == sorted(f"k{i}" for i in range(30))


def test_compressed_csv_files_read_back_the_same(spark, tmp_path):
    rows = spark.createDataFrame([(str(i), None if i % 3 else "", 'a "b", c\nd ') for i in range(50)], "id string, blank string, text string")
    csv_sink(rows, str(tmp_path / "csv"), max_records_per_file=20, compression="lz4")
    assert all(p.name.endswith(".csv.lz4") for p in (tmp_path / "csv").glob("part-*"))
    assert sorted(read_text_csv(spark, str(tmp_path / "csv")).collect(), key=str) == sorted(rows.collect(), key=str)


def test_stream_remembers_keys_over_a_restart_without_counting_them(spark, tmp_path):
    source, seen, checkpoint = (str(tmp_path / name) for name in ("source", "seen", "checkpoint"))
    for first in (0, 5):
        files = spark.range(first, first + 10).selectExpr("concat('f', id) AS path", "id AS length", "timestamp_seconds(id) AS modification_time")
        files.write.mode("append").parquet(source)
        jobs.run_landing_stream(spark, source, files.schema, seen, checkpoint)
    assert sorted(r.length for r in spark.read.parquet(seen).collect()) == list(range(15))
    assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows") == "false"
