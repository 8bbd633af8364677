"""Plan shapes: one scan per reshape, pruned scans, broadcast lookups, no Python."""

from spark_ledger.plans import cleaning, gold, star
from spark_ledger.plans.star import load_bronze, persist_dimensions


def _plan(df) -> str:
    """The physical plan; for an executed adaptive plan, its final part only."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_gold_reads_the_ledger_once_and_prunes_columns(spark, small_dir):
    plan = _plan(gold.yearly_budget_summary(spark, small_dir))
    assert plan.count("FileScan parquet") == 1
    assert "Union" not in plan
    assert "Generate inline" in plan
    assert "META_NOMBRE" not in plan.split("FileScan parquet")[1].split("\n")[0]


def test_unpivot_and_melt_use_one_generator(spark, small_dir):
    for df in (cleaning.year_unpivot(spark, small_dir), cleaning.metric_year_melt(spark, small_dir)):
        plan = _plan(df)
        assert plan.count("FileScan parquet") == 1 and "Union" not in plan


def test_no_python_evaluation_in_jobs(spark, small_dir):
    for df in (gold.gold_variant_diff(spark, small_dir), cleaning.fact_cells(spark, small_dir)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dimension_lookups_are_broadcast(spark, small_dir):
    bronze = load_bronze(spark, small_dir)
    dims = persist_dimensions(spark, bronze)
    from spark_ledger.operators.star import star_lookup

    df = star_lookup(bronze.select("key_value", "sec_ejec", "ejecutora", "departamento_ejecutora",
                                   "provincia_ejecutora", "distrito_ejecutora", "generica",
                                   "especifica_det", "componente"), dims)
    df.collect()
    plan = _plan(df)
    assert plan.count("BroadcastHashJoin") == 4
    assert "SortMergeJoin" not in plan


def test_load_losses_are_hashed_not_sorted(spark, small_dir):
    assert "SortAggregate" not in _plan(star.fact_load_losses(spark, small_dir))
