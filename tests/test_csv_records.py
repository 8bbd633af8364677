"""CSV files with line breaks inside values, read in pieces."""

import glob

import pytest

from spark_ledger.sources.csv import csv_scan_lossy, csv_sink, read_text_csv
from spark_ledger.sources.csv_records import breaks_in_values


@pytest.fixture
def small_pieces(spark):
    """Splits of 200 bytes, so that values reach over one or several of them."""
    for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        spark.conf.set(name, "200")
    yield
    for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"):
        spark.conf.unset(name)


def rows_with_breaks(n=120):
    odd = ["a\nb", "c\r\nd", "\n", 'say "x"\n"y"', "\r", "line\n" * 150, '"', "", None, " z ", "1,2", "ends\r", "Ñ\n"]
    return [(str(i), odd[i % len(odd)], odd[i * 7 % len(odd)]) for i in range(n)]


def test_round_trip_keeps_line_breaks(spark, tmp_path, small_pieces):
    rows = rows_with_breaks()
    frame = spark.createDataFrame(rows, "K string, `V.1` string, W string")
    csv_sink(frame.repartition(2), f"{tmp_path}/t")
    back = read_text_csv(spark, f"{tmp_path}/t")
    assert back.columns == frame.columns
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    assert back.rdd.getNumPartitions() > 10


def test_plain_files_are_left_to_the_csv_reader(spark, tmp_path, small_pieces):
    frame = spark.createDataFrame([(str(i), 'q"uote' * (i % 2)) for i in range(200)], "K string, V string")
    csv_sink(frame.coalesce(1), f"{tmp_path}/t")
    assert not breaks_in_values(spark, f"{tmp_path}/t")
    assert sorted(read_text_csv(spark, f"{tmp_path}/t").collect()) == sorted(frame.collect())


def test_carriage_returns_and_broken_bytes(spark, tmp_path, small_pieces):
    """Lines that end in CR LF, a blank line, a short and a long record, and a byte that is no UTF-8."""
    (tmp_path / "t.csv").write_bytes(b'A,B\r\n"x\r\ny",1\r\n\r\nshort\r\na,b,c\r\n\xd1,"last"')
    rows = csv_scan_lossy(spark, f"{tmp_path}/t.csv").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([("x\r\ny", "1"), ("short", None), ("a", "b"), ("�", "last")], key=repr)


def test_value_that_is_never_closed(spark, tmp_path):
    (tmp_path / "t.csv").write_text('A,B\n1,2\n3,"open\n4,5\n')
    rows = read_text_csv(spark, f"{tmp_path}/t.csv").collect()
    assert len(rows) == 2 and rows[0] == ("1", "2") and glob.glob(f"{tmp_path}/t.csv")
