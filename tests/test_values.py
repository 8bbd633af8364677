"""Whole results of jobs on small tables; every value in them is made up for the test."""

import json
from decimal import Decimal

from ledger_rows import ledger_dir, row
from spark_ledger.operators import catalog
from spark_ledger.operators import star as S
from spark_ledger.plans import cleaning, dictionary, star


def test_header_styles(spark, tmp_path):
    lines = [("a.csv", 1, '﻿"Código Único"; Año ;PIA 2024'), ("a.csv", 2, "x;y;z"), ("b.csv", 1, "One|Two  b")]
    files = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    files.write.parquet(str(tmp_path / "dictionary_files.parquet"))
    rows = dictionary.header_tidy(spark, str(tmp_path)).orderBy("file_name", "position").collect()
    assert [tuple(r) for r in rows] == [
        ("a.csv", 1, '"Código Único"', '"código_único"', "Código Único"),
        ("a.csv", 2, " Año ", "_año_", "Año"),
        ("a.csv", 3, "PIA 2024", "pia_2024", "PIA 2024"),
        ("b.csv", 1, "One", "one", "One"),
        ("b.csv", 2, "Two  b", "two__b", "Two  b"),
    ]


def test_homogenized_ledger(spark):
    clean = row(KEY_VALUE=" k1", SECTOR=" ab ", SECTOR_NOMBRE=" educación  señal ", PIA_2024="1.005", PIM_2024="", GIRADO_2025=None)
    folder = ledger_dir(spark, [clean, clean, row(KEY_VALUE="junk", PIA_2022="n/a")])
    rows = cleaning.homogenize_job(spark, folder).collect()
    assert len(rows) == 2 and rows[0] == rows[1]
    one = rows[0]
    assert (one.key_value, one.sec_ejec, len(one.codes), len(one.labels)) == (" k1", "000001", 27, 25)
    assert "AB" in one.codes and "EDUCACION  SEÑAL" in one.labels
    assert (one.pia_2024, one.pim_2024, one.girado_2025) == (Decimal("1.01"), Decimal("0.00"), Decimal("0.00"))


def test_classifier_and_programme_dimensions(spark):
    folder = ledger_dir(
        spark,
        [
            row(GENERICA="2.3", ESPECIFICA_DET="2", GENERICA_NOMBRE="goods", ESPECIFICA_DET_NOMBRE="fuel", CATEG_GASTO_NOMBRE="current"),
            row(GENERICA="2.3", ESPECIFICA_DET="10", GENERICA_NOMBRE="goods", ESPECIFICA_DET_NOMBRE="food", CATEG_GASTO_NOMBRE="current"),
            row(GENERICA="2.3", ESPECIFICA_DET="10", GENERICA_NOMBRE="goods", ESPECIFICA_DET_NOMBRE="food", CATEG_GASTO_NOMBRE="current"),
            row(GENERICA=None, ESPECIFICA_DET="1", COMPONENTE="4", COMPONENTE_NOMBRE="roads", ACT_PROY_NOMBRE="p", PROGRAMA_PPTO_NOMBRE="q"),
        ],
    )
    rows = star.dim_classifier(spark, folder).orderBy("id_clasificador").collect()
    assert [tuple(r) for r in rows] == [
        ("2.3", "goods", "10", "food", "current", 1),
        ("2.3", "goods", "2", "fuel", "current", 2),
        (None, None, "1", None, None, 3),
    ]
    rows = star.dim_program(spark, folder).orderBy("id_programa").collect()
    assert [tuple(r) for r in rows] == [("4", "roads", "p", "q", 1), ("5000001", "ACTIVIDAD UNO", None, None, 2)]


def test_fact_totals(spark):
    facts = [("PIA", 2024, Decimal("1.50")), ("PIA", 2024, Decimal("2.00")), ("PIM", 2023, Decimal("4.00"))]
    fact = spark.createDataFrame(facts, "tipo_monto string, anio int, monto decimal(18,2)")
    rows = {(r.tipo_monto, r.anio): (r.n_rows, r.total) for r in star.totals_by_metric_year(fact).collect()}
    assert rows == {("PIA", 2024): (2, Decimal("3.50")), ("PIM", 2023): (1, Decimal("4.00"))}


def test_packages_and_record_fields(spark):
    found = {"count": 7, "results": [{"name": "a", "title": "t" * 60, "resources": [{}, {}]}, {}]}
    replies = [
        (1, "package_search", "application/json", json.dumps({"success": True, "result": found})),
        (2, "package_search", "text/html", "<p>" + json.dumps({"success": True, "result": {"count": 1, "results": [{"name": "b"}]}})),
        (3, "package_search", "application/json", json.dumps({"success": False, "result": found})),
        (4, "datastore_search", "application/json", '{"success": true, "result": {"records": [{"z": 1, "a b": null, "m": {"n": 2}}, {"q": 1}]}}'),
        (5, "datastore_search", "application/json", '{"success": true, "result": {"records": []}}'),
        (6, "datastore_search", "text/plain", None),
    ]
    responses = spark.createDataFrame(replies, "response_id long, request_kind string, content_type string, body string")
    listed = catalog.packages(responses).orderBy("response_id", "position").collect()
    assert [tuple(r) for r in listed] == [(1, 1, "a", "t" * 48, 2, 7), (1, 2, "", "", 0, 7), (2, 1, "b", "", 0, 1)]
    fields = catalog.first_record_fields(responses).orderBy("position").collect()
    assert [tuple(r) for r in fields] == [(4, 1, "z"), (4, 2, "a b"), (4, 3, "m")]


def test_plan_of_dense_ids_stays_short(spark):
    rows = spark.range(500).selectExpr("cast(id % 97 as string) AS k", "id")
    plans = []
    for partitions in (2, 60):
        numbered, sizes = S.dense_ids(rows, ["k", "id"], "n", partitions=partitions)
        assert sizes == {None: 500}
        assert [r.n for r in numbered.orderBy("k", "id").collect()] == list(range(1, 501))
        plans.append(len(numbered._jdf.queryExecution().optimizedPlan().toString()))
    assert abs(plans[0] - plans[1]) < 100
