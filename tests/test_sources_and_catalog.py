"""CSV round trips, typed loads, catalogue replies, dictionary files, silver keys and loads."""

import json
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledger_rows import ledger_dir, row
from spark_ledger.operators import catalog as K
from spark_ledger.operators import dictionary as D
from spark_ledger.operators.star import insert_if_absent
from spark_ledger.plans.dictionary import clean_dictionary
from spark_ledger.plans.star import load_fact_resumable
from spark_ledger.sources.csv import csv_scan_lossy, csv_scan_text, csv_sink, load_batches, read_text_csv


def _scratch():
    return tempfile.mkdtemp(prefix="ledger-io-")


def test_csv_round_trip_keeps_text(spark):
    values = [("a", None), ("b", ""), ("c", ' x "q", y '), ("d", "NA"), ("e", " "), ("f", "Ñandú")]
    df = spark.createDataFrame(values, "k string, v string")
    path = os.path.join(_scratch(), "out")
    csv_sink(df, path)
    assert sorted(read_text_csv(spark, path).collect()) == sorted(df.collect())
    nulled = {r.k: r.v for r in csv_scan_text(spark, path).collect()}
    assert nulled["b"] is None and nulled["d"] is None and nulled["e"] == " "


def test_lossy_scan_replaces_invalid_bytes(spark):
    folder = _scratch()
    # Made-up extract whose second value holds the byte 0xD1, which is not valid UTF-8.
    with open(os.path.join(folder, "part.csv"), "wb") as f:
        f.write(b'K,V,W\n"1","A\xd1O",\n"2","NA",""\n')
    rows = {r.K: (r.V, r.W) for r in csv_scan_lossy(spark, folder).collect()}
    assert rows["1"] == ("A�O", None)
    assert rows["2"] == ("NA", "")


def test_batch_load_replaces_then_appends(spark):
    folder = _scratch()
    files = []
    for i in range(2):
        p = os.path.join(folder, f"f{i}.csv")
        with open(p, "w") as f:
            f.write(f'K,V\n"{i}","x"\n')
        files.append(p)
    table = os.path.join(folder, "table")
    spark.createDataFrame([("old", "y")], "K string, V string").write.parquet(table)
    assert sorted(r.K for r in load_batches(spark, files, table).collect()) == ["0", "1"]


def _replies(spark, bodies):
    rows = [
        (i, kind, f"u{i}", 200, ctype, body)
        for i, (kind, ctype, body) in enumerate(bodies)
    ]
    return spark.createDataFrame(
        rows, "response_id long, request_kind string, request_url string, http_status int, content_type string, body string"
    )


def test_payload_recovery_and_success_flag(spark):
    show = json.dumps({"success": True, "result": {"resources": [
        {"id": "a", "name": "Gasto 2022", "url": "u1", "format": "csv"},
        {"id": "b", "name": "Gasto 2022 v2", "url": "u2", "format": "CSV"},
        {"id": "c", "name": "Otro 2016-2018", "url": "u3"},
        {"id": "d", "name": "sin año", "url": "u4", "format": "zip"},
    ]}})
    replies = _replies(spark, [
        ("package_show", "text/html", f"<html><pre>{show}</pre></html>"),
        ("package_show", "application/json", '{"success": "true"}'),
        ("package_show", "text/html", "<html>blocked</html>"),
        ("package_show", None, '{"success": true, "result": {"resources": [{"name": "x"'),
    ])
    p = {r.response_id: (r.payload, r.success) for r in K.with_payload(replies).collect()}
    assert p[0] == (show, True)
    assert p[1] == ('{"success": "true"}', None)
    assert p[2] == (None, None) and p[3] == (None, None)
    manifest = {r.period: (r.id, r.format) for r in K.manifest(replies).collect()}
    assert manifest["2022"] == ("b", "CSV")
    assert manifest["2016-2018"] == ("c", "")
    assert manifest["sin_año"] == ("d", "ZIP")
    ranked = [(r.name_rank, r.period) for r in K.resources_by_name(replies).orderBy("name_rank").collect()]
    assert ranked[0] == (1, "N/A") and (2, "2016") in ranked


def test_landing_match_rules(spark):
    periods = spark.createDataFrame([("2022",), ("2016_2018",), ("2030",)], "period string")
    files = spark.createDataFrame(
        [("/d/2022_2026_gasto.csv", 2_000_000), ("/d/2016_2018_gasto.csv", 0), ("/d/2030.CSV", 5), ("/d/2030.csv.part", 5)],
        "path string, length long",
    )
    out = {r.period: (r.missing, r.size_mb) for r in K.landing_audit(periods, files).collect()}
    assert out["2022"] == (False, 2.0)
    assert out["2016_2018"] == (False, 0.0)
    assert out["2030"] == (True, None)


def test_periods_meet_few_files_that_lack_them(spark):
    """A range of years is looked for by its rarest piece, not by a year that most names hold."""
    names = [(f"/d/2022_{i:03}.csv", i) for i in range(300)] + [("/d/x2022_2024.csv", 7)]
    files = spark.createDataFrame(names, "path string, length long")
    periods = spark.createDataFrame([("2022_2024",), ("",), ("202",), (None,)], "period string")
    matches = K.landing_matches(periods, files)
    assert {r.period: r.n for r in matches.groupBy("period").agg(F.count("*").alias("n")).collect()} == {"2022_2024": 1, "": 301, "202": 301}


def test_dictionary_files_with_bom_quotes_and_delimiters(spark):
    # Made-up dictionary lines in two files with different delimiters.
    lines = [
        ("a.csv", 1, '\ufeff"VARIABLE";"TIPO_DATO";"DESCRIPCION"'),
        ("a.csv", 2, 'PIA;Numérico;"Monto; con ""comillas"""'),
        ("a.csv", 3, 'PIA;Numérico;"Monto; con ""comillas"""'),
        ("a.csv", 4, ""),
        ("b.txt", 1, "VARIABLE|TIPO_DATO|DESCRIPCION|"),
        ("b.txt", 2, " RUBRO |Carácter|"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    delims = {r.file_name: r.delimiter for r in D.headers(df).collect()}
    assert delims == {"a.csv": ";", "b.txt": "|"}
    cleaned = sorted(clean_dictionary(df).collect(), key=str)
    assert [tuple(r) for r in cleaned] == [
        ("a.csv", "PIA", "Numérico", 'Monto; con "comillas"'),
        ("b.txt", " RUBRO ", "Carácter", None),
    ]


def test_insert_if_absent_twice_adds_nothing(spark):
    incoming = spark.createDataFrame([("k1", 2, 5), ("k1", 1, 7), ("k2", 1, 3)], "key string, ordinal int, v int")
    target = spark.createDataFrame([], incoming.schema)
    first = insert_if_absent(target, incoming, "key", [F.col("ordinal")])
    assert sorted((r.key, r.v) for r in first.collect()) == [("k1", 7), ("k2", 3)]
    assert insert_if_absent(first, incoming, "key", [F.col("ordinal")]).count() == 0


def test_resumed_fact_load_equals_one_run(spark):
    cand = spark.createDataFrame(
        [(f"k{i % 40}", "K", 1, 1, 1, 1, 2024, "PIA", Decimal(i), i % 3) for i in range(120)],
        "fact_key string, key_value string, id_institucion int, id_geografia int, id_clasificador int, "
        "id_programa int, anio int, tipo_monto string, monto decimal(18,2), ordinal int",
    )
    once = load_fact_resumable(spark, cand, os.path.join(_scratch(), "once"), 4)
    resumed_path = os.path.join(_scratch(), "resumed")
    load_fact_resumable(spark, cand, resumed_path, 4, stop_after=1)
    resumed = load_fact_resumable(spark, cand, resumed_path, 4)
    assert sorted(once.collect()) == sorted(resumed.collect())
    assert resumed.count() == 40


def test_jobs_run_on_a_built_folder(spark):
    folder = ledger_dir(spark, [row(PIA_2024="1"), row(KEY_VALUE="K2", PIA_2025="2")])
    from spark_ledger.plans import gold

    assert {r.anio: r.n_rows for r in gold.yearly_budget_summary(spark, folder).collect()} == {2024: 1, 2025: 1}


def test_sniffed_scan_of_files(spark):
    from spark_ledger.sources.csv import csv_scan_sniffed

    folder = _scratch()
    # Made-up dictionary files: one with a byte-order mark and semicolons, one with tabs.
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write('\ufeff"VARIABLE";"TIPO_DATO";"DESCRIPCION"\nPIA;Numérico;"Monto; ""x"""\n')
    with open(os.path.join(folder, "b.tsv"), "w", encoding="utf-8") as f:
        f.write("VARIABLE\tTIPO_DATO\tDESCRIPCION\n RUBRO \tCarácter\t\n")
    df = csv_scan_sniffed(spark, [os.path.join(folder, "a.csv"), os.path.join(folder, "b.tsv")])
    assert df.columns == ["VARIABLE", "TIPO_DATO", "DESCRIPCION"]
    assert sorted(tuple(r) for r in df.collect()) == sorted(
        [("PIA", "Numérico", 'Monto; "x"'), (" RUBRO ", "Carácter", None)]
    )


def test_periods_rank_without_a_single_task(spark):
    periods = spark.createDataFrame([(f"{i:03}",) for i in range(50)], "period string")
    ranked = K.period_rank(periods)
    assert {r.period: r.period_rank for r in ranked.collect()} == {f"{i:03}": 50 - i for i in range(50)}
    assert "Window" not in ranked._jdf.queryExecution().toString()
    assert K.period_rank(periods.limit(0)).count() == 0
