"""Jobs on wide rows: what they shuffle, sort and store."""

from ledger_rows import ledger_dir, row
from pyspark.sql import functions as F

from spark_ledger.operators.profile import part_by_repeats
from spark_ledger.plans import star
from spark_ledger.session import prepare


def shuffled_widths(spark, build):
    """How many columns each shuffle of a job's plan carries."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)

    def walk(node):
        children = node.children()
        below = [width for i in range(children.size()) for width in walk(children.apply(i))]
        return below + [node.output().size()] * (node.nodeName() == "Exchange")

    try:
        return walk(build()._jdf.queryExecution().executedPlan())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_partitioned_tables_are_written_without_a_sort(spark, tmp_path):
    prepare(spark)
    rows = spark.range(10).select("id", (F.col("id") % 3).cast("int").alias("year"))
    rows.createOrReplaceTempView("rows_by_year")
    spark.sql(f"CREATE TABLE by_year (id BIGINT, year INT) USING parquet PARTITIONED BY (year) LOCATION '{tmp_path}'")
    try:
        plan = spark.sql("EXPLAIN INSERT INTO by_year SELECT * FROM rows_by_year").first()[0]
    finally:
        spark.sql("DROP TABLE by_year")
    assert "Sort" not in plan


def test_rows_of_single_ids_are_told_apart_before_any_wide_shuffle(spark):
    # Made-up ids: 300 single ones, 20 that occur three times, and two rows without an id.
    keys = [f"S{i}" for i in range(300)] + [f"R{i % 20}" for i in range(60)] + [None, None]
    rows = spark.createDataFrame([(key, i, "x") for i, key in enumerate(keys)], "key string, i int, text string")
    single, repeats = part_by_repeats(rows, "key")
    assert sorted(r.key for r in single.collect()) == sorted(keys[:300])
    assert sorted(r.i for r in repeats.collect()) == list(range(300, 362))
    assert max(shuffled_widths(spark, lambda: part_by_repeats(rows, "key")[0])) <= 2


def test_fact_moves_only_cells_of_repeated_ids(spark):
    # Made-up lines: K1 occurs once, with both commitments of a year, and K2 in two lines.
    cells = {"K1": [{"COMPROMETIDO_ANUAL_2024": "9", "COMPROMETIDO_2024": "7"}], "K2": [{"PIA_2024": "5", "PIM_2025": "1"}, {"PIA_2024": "3"}]}
    bronze = star.load_bronze(spark, ledger_dir(spark, [row(KEY_VALUE=k, **amounts) for k, lines in cells.items() for amounts in lines]))
    dims = star.persist_dimensions(spark, bronze)
    fact = star.fact_rows(bronze, dims)
    found = sorted((r.key_value, r.tipo_monto, r.anio, int(r.monto)) for r in fact.collect())
    assert found == [("K1", "COMPROMETIDO", 2024, 7), ("K2", "PIA", 2024, 3), ("K2", "PIM", 2025, 1)]
    assert sorted(star.first_per_fact_key(star.fact_candidates(bronze, dims)).collect()) == sorted(fact.collect())
    assert fact._jdf.queryExecution().optimizedPlan().nodeName() == "Union"


def test_fact_load_stores_only_the_batches_that_it_loads(spark, tmp_path, monkeypatch):
    ids = ", ".join(f"1 AS {c}" for c in star.ID_COLUMNS)
    rows = spark.sql(
        f"SELECT concat('k', id % 50) AS fact_key, 'K' AS key_value, {ids}, 2024 AS anio, 'PIA' AS tipo_monto, "
        "cast(id AS decimal(18,2)) AS monto, 0 AS ordinal FROM range(80)"
    )
    monkeypatch.setattr(star, "fresh_path", lambda _, name: str(tmp_path / name))
    fact = star.load_fact_resumable(spark, rows, str(tmp_path / "fact"), n_batches=4, stop_after=1)
    assert len(list((tmp_path / "fact-batches").glob("batch=*"))) == 1
    assert 0 < fact.count() == fact.select("fact_key").distinct().count() < 50
