"""What jobs write and check: audits of stored gold, the star's keys, quarantine, CSV extracts, queues."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledger_rows import ledger_dir, ledger_frame, row
from spark_ledger.functions import amounts as A
from spark_ledger.operators import catalog as K
from spark_ledger.operators import clean
from spark_ledger.operators import dictionary as D
from spark_ledger.plans import audits, extracts, gold, star
from spark_ledger.plans.bronze import to_bronze
from spark_ledger.sources.csv import csv_sink
from spark_ledger.spec import LedgerSpec


def test_audit_sees_a_row_lost_from_stored_gold(spark):
    folder = ledger_dir(spark, [row(KEY_VALUE="K1", PIA_2024="10"), row(KEY_VALUE="K2", PIA_2024="20")])
    raw, spec = gold.load_ledger(spark, folder)
    stages, table = gold.build_staged_gold(spark, raw, spec)
    status = lambda g: {r.validation: r.audit_status for r in audits.audit_tables(stages, g, spec).collect()}
    assert status(table)[audits.TOTAL_PIA] == "IMMATERIAL"
    assert status(table.where("key_value <> 'K2'"))[audits.TOTAL_PIA] == "REVIEW"
    assert status(table)[audits.ROW_PARITY] == "OK"
    stages.table = stages.table.where("key_value <> 'K2'")
    assert status(table)[audits.ROW_PARITY] == "REVIEW"


def test_audit_of_an_empty_ledger(spark):
    raw, spec = gold.load_ledger(spark, ledger_dir(spark, []))
    stages, table = gold.build_staged_gold(spark, raw, spec)
    assert stages.raw_rows == 0 and audits.audit_tables(stages, table, spec).count() == 9


def test_fact_with_a_bad_key_is_not_published(spark):
    built = star.build_star(spark, to_bronze(ledger_frame(spark, [row(PIA_2024="10", PIM_2024="7")])))
    star.validate_fact(built.fact, built.dims)
    with pytest.raises(star.KeyViolation, match="repeated"):
        star.validate_fact(built.fact.union(built.fact), built.dims)
    with pytest.raises(star.KeyViolation, match="missing"):
        star.validate_fact(built.fact.withColumn("id_geografia", F.lit(99)), built.dims)


def test_star_keeps_cells_it_cannot_place(spark):
    rows = [
        row(KEY_VALUE="K1", PIA_2024="abc", EJECUTORA=None),
        row(KEY_VALUE=None, PIM_2024="5"),
        row(KEY_VALUE="K3", PIA_2024="4"),
    ]
    built = star.build_star(spark, to_bronze(ledger_frame(spark, rows)))
    aside = {(r.key_value, r.column, r.text, r.is_junk) for r in built.quarantine.collect()}
    assert aside == {("K1", "pia_2024", "abc", True), (None, "pim_2024", "5", False)}
    assert [(r.key_value, r.monto) for r in built.fact.collect()] == [("K3", Decimal("4.00"))]


def test_dimension_values(spark):
    rows = [row(SEC_EJEC="2"), row(SEC_EJEC="10", EJECUTORA_NOMBRE="UNIDAD DIEZ"), row(SEC_EJEC=None), row(SEC_EJEC="2")]
    dims = star.persist_dimensions(spark, to_bronze(ledger_frame(spark, rows)))
    units = dims["institution"][0].orderBy("id_institucion").collect()
    assert [(r.sec_ejec, r.ejecutora_nombre, r.id_institucion) for r in units] == [
        ("10", "UNIDAD DIEZ", 1), ("2", "UNIDAD UNO", 2), (None, "UNIDAD UNO", 3),
    ]
    assert [tuple(r) for r in dims["geography"][0].collect()] == [
        ("01", "DEPARTAMENTO UNO", "01", "PROVINCIA UNO", "01", "DISTRITO UNO", 1)
    ]


def test_losses_add_up_to_the_ledger(spark):
    rows = [
        row(KEY_VALUE="K1", PIA_2024="10"), row(KEY_VALUE="K1", PIA_2024="30"), row(KEY_VALUE="K2", PIA_2024="-4"),
        row(KEY_VALUE=None, PIA_2024="5"), row(KEY_VALUE="K3", PIA_2024="6", GENERICA=None), row(PIA_2024="x"),
    ]
    got = {r.outcome: (r.n_cells, int(r.amount), r.fact_rows) for r in star.fact_load_losses(spark, ledger_dir(spark, rows)).collect()}
    assert got == {
        "candidate": (2, 40, 1), "negative": (1, -4, 0), "null key": (1, 5, 0), "no dimension": (1, 6, 0), "junk": (1, 0, 0),
    }


def test_units_are_ranked_within_their_department(spark):
    rows = [
        row(SEC_EJEC="a", PIM_2024="10", DEVENGADO_2024="5"), row(SEC_EJEC="b", PIM_2023="10", DEVENGADO_2023="1"),
        row(SEC_EJEC="c", PIM_2024="20", DEVENGADO_2024="10"), row(SEC_EJEC="d", DEVENGADO_2024="3"),
    ]
    got = {r.sec_ejec: r.department_rank for r in gold.execution_by_region_unit(spark, ledger_dir(spark, rows)).collect()}
    assert got == {"b": 1, "a": 2, "c": 2, "d": 4}


def test_swapped_deliveries_swap_their_changes(spark):
    old = ledger_frame(spark, [row(KEY_VALUE="K1", PIM_2024="1"), row(KEY_VALUE="K2"), row(KEY_VALUE=None)])
    new = ledger_frame(spark, [row(KEY_VALUE="K1", PIM_2024="4"), row(KEY_VALUE="K2"), row(KEY_VALUE="K2"), row(KEY_VALUE="K3", META="")])
    there = {r.key_value: tuple(r)[1:] for r in extracts.delivery_changes(old, new).collect()}
    back = {r.key_value: tuple(r)[1:] for r in extracts.delivery_changes(new, old).collect()}
    assert there == {"K1": (1, 1, 3, 0), "K2": (1, 0, 0, 0), "K3": (1, 0, 0, 0)}
    assert back == {k: (removed, added, -pim, -paid) for k, (added, removed, pim, paid) in there.items()}


def test_extracts_of_two_dialects_make_one_star(spark, tmp_path):
    plain, renamed = str(tmp_path / "plain"), str(tmp_path / "renamed")
    csv_sink(ledger_frame(spark, [row(KEY_VALUE="K1", PIA_2024="10")]), plain)
    other = ledger_frame(spark, [row(KEY_VALUE="K2", PIA_2024="20")]).withColumnsRenamed(
        {"COMPONENTE": "ACTIVIDAD_ACCION_OBRA", "PIA_2024": "MONTO_PIA_2024"}
    )
    csv_sink(other.withColumn("NOTE", F.lit("kept")), renamed)
    built = extracts.csv_to_star(spark, [plain, renamed])
    assert {(r.key_value, r.tipo_monto, r.anio, int(r.monto)) for r in built.fact.collect()} == {("K1", "PIA", 2024, 10), ("K2", "PIA", 2024, 20)}
    assert {r.note for r in extracts.read_extracts(spark, [plain, renamed]).collect()} == {None, "kept"}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        extracts.csv_to_gold(spark, [plain, str(tmp_path / "absent")])


def test_payloads_are_whole_json(spark):
    """Made-up replies: trailing text, a key given twice, two values, a page around the payload."""
    bodies = ['{"a":1} tail', '{"success":true,"a":1,"a":2}', '{"a":1},{"b":2}', "", 'x {"success":false} y']
    frame = extracts.prepare(spark).createDataFrame(list(enumerate(bodies)), "id int, body string")
    got = [r[0] for r in frame.orderBy("id").select(K.json_payload(F.col("body"), F.lit("application/json"))).collect()]
    assert got == ['{"a":1}', bodies[1], None, None, '{"success":false}']


def test_queue_lists_what_has_not_landed(spark):
    """Made-up replies of one package, of which the later counts."""
    reply = lambda *names: '{"success":true,"result":{"resources":[%s]}}' % ",".join('{"id":"%s","name":"Gasto %s"}' % (n, n) for n in names)
    rows = [(1, "u", "package_show", "application/json", reply("2020"), 1), (2, "u", "package_show", "application/json", reply("2021", "2022"), 2)]
    replies = extracts.prepare(spark).createDataFrame(
        rows, "response_id long, request_url string, request_kind string, content_type string, body string, fetched_at int"
    )
    files = spark.createDataFrame([("/in/gasto_2021.csv", 5)], "path string, length long")
    assert [tuple(r) for r in K.download_queue(replies, files).collect()] == [("u", "2022", "2022", None, "")]


def test_dictionary_lines_of_any_width(spark):
    lines = [",".join(f"C{i}" for i in range(12)), ",".join(str(i) for i in range(12))]
    frame = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string")
    assert D.named_columns(frame, ["C0", "C11", "absent"]).first()[2:] == ("0", "11", None)


def test_one_scan_writes_gold_and_quarantine(spark):
    """Rows with junk come out whole, with their text, beside the gold of all others."""
    raw = ledger_frame(spark, [row(KEY_VALUE="K1", PIA_2024="10", PIM_2025="5"), row(KEY_VALUE="K2", PIA_2024="abc", PIM_2025="7")])
    spec = LedgerSpec.from_columns(raw.columns)
    table, aside = gold.write_one_pass(spark, raw, spec)
    columns = table.columns
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, gold.one_pass_gold(raw, spec).select(columns).collect()))
    assert {r.key_value for r in table.collect()} == {"K1"}
    assert [(r.key_value, r.junk_values) for r in aside.collect()] == [("K2", {"pia_2024": "abc"})]


def test_casts_keep_junk_rows_whole(spark):
    """Sound rows are cast; the others keep every column as it came, and say which amounts are junk."""
    bad = row(KEY_VALUE="K2", PIA_2024="abc", PIM_2025=" ", SEC_EJEC=None)
    raw = ledger_frame(spark, [row(KEY_VALUE="K1", PIA_2024=" 1.5e1 ", PIM_2025=""), bad, bad])
    spec = LedgerSpec.from_columns(raw.columns)
    amounts = [F.col("KEY_VALUE").alias("key_value"), A.trusted_value(F.col("PIA_2024")).alias("a"), A.trusted_value(F.col("PIM_2025")).alias("b")]
    sound, aside = clean.part_junk_rows(raw, spec, amounts, "casts")
    assert [tuple(r) for r in sound.collect()] == [("K1", Decimal("15.00"), None)]
    assert [r.asDict() for r in aside.collect()] == [bad | {"junk_columns": ["PIA_2024", "PIM_2025"]}] * 2


def test_amounts_are_parsed_once(spark):
    """The condition on whole rows does not move below the casts."""
    raw = ledger_frame(spark, [row()])
    spark.conf.set("spark.sql.debug.maxToStringFields", "10000")
    try:
        plan = gold.staged_gold(raw, LedgerSpec.from_columns(raw.columns))._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")
    assert plan.count(" AS devengado_2023#") == 1
    filters = [line for line in plan[plan.index("Generate") :].split("\n") if "Filter" in line]
    assert not any("+ cast(" in line or "+ coalesce(" in line for line in filters)
