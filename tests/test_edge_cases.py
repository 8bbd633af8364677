"""Hand-built edge cases: header names, labels, amount policies, keys, filters and audits."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledger_rows import ledger_dir, ledger_frame, row
from spark_ledger.functions import amounts as A
from spark_ledger.functions.keys import fact_key, silver_key, super_key
from spark_ledger.functions.text import clean_label, snake_case
from spark_ledger.operators.profile import clash_order, distinct_on
from spark_ledger.operators.schema import HeaderCollision, measure_columns, ordered_names, snake_case_names
from spark_ledger.operators.star import dense_ids
from spark_ledger.plans import audits, cleaning, gold, star


def test_snake_case_headers():
    assert snake_case(" Código  Único ") == "codigo_unico"
    assert snake_case("AÑO") == "a_o"
    assert snake_case("PIA 2024") == "pia_2024"
    assert snake_case(snake_case("__Á b__")) == snake_case("__Á b__")
    with pytest.raises(HeaderCollision):
        snake_case_names(["PIA 2024", "pia_2024"])


def test_column_order_and_measure_rules():
    names = ["b", "comprometido_anual_2022", "a", "comprometido_2025", "x_2020_2024"]
    assert ordered_names(names) == ["b", "a", "comprometido_2025", "comprometido_anual_2022", "x_2020_2024"]
    full = {m.column: (m.metric, m.year) for m in measure_columns(names, "full")}
    first = {m.column: (m.metric, m.year) for m in measure_columns(names, "first_token")}
    assert full["x_2020_2024"] == ("x_2020", 2024)
    assert first["x_2020_2024"] == ("X", 2020)
    assert first["comprometido_anual_2022"] == ("COMPROMETIDO", 2022)


def test_label_cleaning(spark):
    df = spark.createDataFrame([(" educación pequeña ",), (" ",), (None,), ("ÁÉÍÓÚ ñü",)], "v string")
    out = [r[0] for r in df.select(clean_label(F.col("v"))).collect()]
    assert out == ["EDUCACION PEQUEÑA", "", None, "AEIOU ÑÜ"]


AMOUNT_CASES = [
    # text, strict blank-as-zero, strict blank-as-null, lenient, profile junk, strict junk
    (None, Decimal("0.00"), None, Decimal("0.00"), False, False),
    ("", Decimal("0.00"), None, Decimal("0.00"), True, False),
    ("abc", None, None, Decimal("0.00"), True, True),
    (" ", None, None, Decimal("0.00"), True, True),
    ("1e3", Decimal("1000.00"), Decimal("1000.00"), Decimal("1000.00"), True, False),
    (" 12 ", Decimal("12.00"), Decimal("12.00"), Decimal("0.00"), True, False),
    ("12.345", Decimal("12.35"), Decimal("12.35"), Decimal("12.35"), False, False),
    ("-0.005", Decimal("-0.01"), Decimal("-0.01"), Decimal("-0.01"), False, False),
    ("12\n", None, None, Decimal("0.00"), True, True),
    ("+5", None, None, Decimal("0.00"), True, True),
    (".5", None, None, Decimal("0.00"), True, True),
    ("NaN", None, None, Decimal("0.00"), True, True),
    ("1,250.00", None, None, Decimal("0.00"), True, True),
    ("99999999999999999999", None, None, Decimal("0.00"), False, True),
]


def test_amount_policies(spark):
    df = spark.createDataFrame([(c[0],) for c in AMOUNT_CASES], "v string")
    v = F.col("v")
    got = df.select(
        A.blank_as_zero(v), A.blank_as_null(v), A.lenient_value(v), A.is_profile_junk(v), A.is_junk(v),
        A.any_junk(["v"]),
    ).collect()
    for case, r in zip(AMOUNT_CASES, got):
        assert tuple(r)[:5] == case[1:], case[0]
        assert r[5] == case[5], case[0]


def test_row_junk_check_matches_cell_checks(spark):
    rows = [("1", "2"), ("", None), (" 3 ", "x"), ("1e400", "1"), ("4\u00015", "6"), ("7", "12345678901234567")]
    df = spark.createDataFrame(rows, "a string, b string")
    cell = A.is_junk(F.col("a")) | A.is_junk(F.col("b"))
    for r in df.select(A.any_junk(["a", "b"]).alias("row"), cell.alias("cells")).collect():
        assert r.row == r.cells


def test_activity_filters_and_variants(spark):
    rows = [
        row(KEY_VALUE="K1", PIA_2024="5", PIM_2024="-5"),
        row(KEY_VALUE="K2", CERTIFICADO_2023="7"),
        row(KEY_VALUE="K3", PIA_2022="10", DEVENGADO_2022="4"),
        row(KEY_VALUE="K4", COMPROMETIDO_ANUAL_2025="9"),
    ]
    folder = ledger_dir(spark, rows)
    staged = {r.key_value: r for r in gold.gold_staged_build(spark, folder).collect()}
    one_pass = {(r.key_value, r.anio) for r in gold.gold_one_pass_build(spark, folder).collect()}
    assert set(staged) == {"K3"}
    assert ("K2", 2023) in one_pass and ("K4", 2025) in one_pass and ("K1", 2024) not in one_pass
    assert staged["K3"].pia == Decimal("10.00")
    savings = audits.filter_savings(spark, folder).first()
    assert (savings.total_original, savings.total_filtrado, savings.filas_eliminadas) == (4, 2, 2)


def test_junk_rows_are_quarantined(spark):
    rows = [row(KEY_VALUE="K1", PIA_2022="abc"), row(KEY_VALUE="K2", PIA_2022="3")]
    folder = ledger_dir(spark, rows)
    kept = [r.key_value for r in cleaning.amounts_zero_cast(spark, folder).collect()]
    assert kept == ["K2"]
    parity = audits.check_row_parity(spark, folder).first()
    assert (parity.valor_a, parity.valor_b, parity.passed) == (Decimal("2.00"), Decimal("1.00"), False)
    assert len(cleaning.amounts_lenient_cast(spark, folder).collect()) == 2


def test_key_recipes(spark):
    df = spark.createDataFrame([("1", "23", "x"), ("12", "3", "x"), (None, "1", "y")], "a string, b string, c string")
    rows = df.select(
        super_key(["a", "b"]).alias("s"), silver_key(["a", "b"]).alias("k"), fact_key(F.col("a"), F.col("b"), F.col("c")).alias("f")
    ).collect()
    assert rows[0].s == rows[1].s and rows[0].k == rows[1].k
    assert rows[2].s is not None and rows[2].k is not None and rows[2].f is None
    assert silver_key([F.lit("ab")]) is not None


def test_distinct_on_does_not_depend_on_partitioning(spark):
    data = [(k % 7, k, f"v{k % 5}") for k in range(200)] + [(None, 1, "n")]
    df = spark.createDataFrame(data, "k int, n int, v string")
    a = distinct_on(df.repartition(3), ["k"], [F.col("n")], descending=True).collect()
    b = distinct_on(df.repartition(11, "v"), ["k"], [F.col("n")], descending=True).collect()
    assert sorted(a, key=str) == sorted(b, key=str)
    assert {r.k: r.n for r in a}[3] == 199


def test_dense_ids_order_nulls_last(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,), ("c",), ("aa",)], "k string").repartition(3)
    out, n = dense_ids(df, ["k"], "id", partitions=2)
    assert n == {None: 5}
    assert [(r.k, r.id) for r in out.orderBy("id").collect()] == [("a", 1), ("aa", 2), ("b", 3), ("c", 4), (None, 5)]
    grouped = spark.createDataFrame([("x", "b"), ("y", "a"), ("x", "a"), ("y", None), ("y", "c")], "g string, k string")
    out, n = dense_ids(grouped.repartition(4), ["k"], "id", partitions=3, group="g")
    assert n == {"x": 2, "y": 3}
    got = sorted((r.g, r.k, r.id) for r in out.collect() if r.k is not None)
    assert got == [("x", "a", 1), ("x", "b", 2), ("y", "a", 1), ("y", "c", 2)]
    assert [r.id for r in out.collect() if r.k is None] == [3]


def test_star_drops_null_keys_and_first_commitment_wins(spark):
    rows = [
        row(KEY_VALUE="K1", COMPROMETIDO_2024="10", COMPROMETIDO_ANUAL_2024="20"),
        row(KEY_VALUE="K2", EJECUTORA=None, PIA_2024="5"),
        row(KEY_VALUE="K3", PIA_2024="10"),
        row(KEY_VALUE="K3", PIA_2024="20", META="00002"),
    ]
    folder = ledger_dir(spark, rows)
    lookup = [r.key_value for r in star.star_lookup(spark, folder).collect()]
    assert sorted(lookup) == ["K1", "K3", "K3"]
    orphans = {r.check_name: r.orphans for r in star.orphan_count(spark, folder).collect()}
    assert orphans["institution_sec_ejec"] == 0 and orphans["institution"] == 1
    fact = star.star_schema_build(spark, folder).collect()
    by_key = {(r.key_value, r.tipo_monto): r.monto for r in fact}
    assert by_key[("K1", "COMPROMETIDO")] == Decimal("10.00")
    assert by_key[("K3", "PIA")] in (Decimal("10.00"), Decimal("20.00"))
    assert len([r for r in fact if r.key_value == "K3"]) == 1
    report = {r.validation: r.audit_status for r in star.fact_reconciliation_report(spark, folder).collect()}
    assert report["Reconciliación PIA 2024"] == "REVIEW"


def test_clash_order_sorts_text_descending_nulls_first(spark):
    df = spark.createDataFrame([("k", "10"), ("k", "9"), ("k", None)], "key string, amount string")
    assert [r.amount for r in df.orderBy(*clash_order("key", "amount")).collect()] == [None, "9", "10"]


def test_fact_reconciliation_statuses(spark):
    bronze = ledger_frame(spark, [row(PIA_2024="0")]).toDF(*[c.lower() for c in ledger_frame(spark, []).columns])
    fact = spark.createDataFrame([], "anio int, tipo_monto string, monto decimal(18,2)")
    report = {r.validation: r.audit_status for r in star.reconcile_fact(bronze, fact).collect()}
    assert report["Reconciliación PIA 2024"] == "REVIEW"
    fact = spark.createDataFrame([(2024, "PIA", Decimal("0"))], "anio int, tipo_monto string, monto decimal(18,2)")
    report = {r.validation: r.audit_status for r in star.reconcile_fact(bronze, fact).collect()}
    assert report["Reconciliación PIA 2024"] == "EXACT"
