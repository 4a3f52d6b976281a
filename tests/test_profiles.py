"""Profiles: nested history against the reference SQL, order independence, upserts."""

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from plateview.operators import cleaning, profiles as P
from plateview.operators.profiles import build_profiles, explode_profile_history
from plateview.plans import jobs
from plateview.plans.store import SHARES, spread
from plateview.schema import CLEAN_SCHEMA, HISTORY_FIELDS, PROFILE_COLUMNS
from tests.compare import diff, spark_rows

SCALARS = [c for c in PROFILE_COLUMNS if c != "violations"]


def test_one_profile_per_id_and_history_sizes_add_up(spark, sf001):
    built = jobs.build_profiles(spark, sf001)
    assert built.count() == built.select("camis").distinct().count()
    total = built.agg(F.sum(F.size("violations"))).first()[0]
    assert total == jobs.raw_rows(spark, sf001).count()


def test_stored_history_positions_equal_array_positions(spark, odd):
    stored = spark_rows(jobs.explode_history(spark, odd))
    nested = spark_rows(explode_profile_history(jobs.build_profiles(spark, odd)))
    assert stored == nested, diff(stored, nested)


def test_profiles_do_not_depend_on_input_order_or_partitioning(spark, odd):
    raw = jobs.raw_rows(spark, odd)
    a = build_profiles(cleaning.clean_inspections(raw))
    shuffled = raw.repartition(7).orderBy(F.rand(seed=3))
    b = build_profiles(cleaning.clean_inspections(shuffled.repartition(5)))
    assert spark_rows(a) == spark_rows(b)


def test_refresh_equals_full_rebuild(spark, sf001):
    refreshed = spark_rows(jobs.refresh_profiles(spark, sf001))
    full = spark_rows(jobs.build_profiles(spark, sf001))
    assert refreshed == full, diff(refreshed, full)


def data_files(base):
    return {p: p.stat().st_mtime_ns for p in Path(base).glob("data-*/*/*/*.parquet")}


def test_history_fields_order_is_recency_order():
    assert HISTORY_FIELDS[:2] == ["inspection_date", "grade_date"]


def test_spreading_keeps_most_rows_of_a_restaurant_together(spark):
    day = F.date_add(F.lit("2026-01-01").cast("date"), (F.col("id") % 97).cast("int"))
    rows = spark.range(4000, numPartitions=1).select((F.col("id") % 20).alias("camis"), day.alias("inspection_date"))
    placed = spread(rows).withColumn("place", F.spark_partition_id())
    counts = placed.groupBy("camis").agg(F.countDistinct("place").alias("places"), F.count("*").alias("n")).collect()
    assert len(counts) == 20 and all(r.places <= SHARES and r.n == 200 for r in counts)


def history_of_two(spark):
    visits = [(camis, day, text) for camis in (1, None) for day in range(7) for text in "ab"]
    rows = spark.createDataFrame(visits, "camis long, day int, action string")
    day = F.date_add(F.lit("2026-01-01").cast("date"), F.col("day"))
    others = {f.name: F.lit(None).cast(f.dataType) for f in CLEAN_SCHEMA if f.name not in ("camis", "action")}
    return rows.select("camis", "action", *[v.alias(c) for c, v in (others | {"inspection_date": day}).items()])


def test_rows_are_dealt_by_restaurant_before_they_are_folded(spark):
    plan = P.fold_profiles(history_of_two(spark))._jdf.queryExecution().executedPlan().toString()
    # The last exchange of the text is the first to run; no aggregate comes below it.
    assert "REBALANCE" in plan and "Aggregate" not in plan[plan.index("REBALANCE"):]


def test_long_histories_are_put_together_from_runs(spark, monkeypatch):
    monkeypatch.setattr(P, "RUN", 4, raising=False)
    nested = build_profiles(history_of_two(spark))
    want = [(f"2026-01-0{day}", text) for day in range(7, 0, -1) for text in "ba"]
    for row in nested.collect():
        assert [(str(e.inspection_date), e.action) for e in row.violations] == want
    profiles, history = (spark.createDataFrame([(1, x)], f"camis long, {c}") for x, c in (("name", "dba string"), (1, "pos int")))
    plan = P.nest_history(profiles, history, F.struct("pos"))._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan


def test_only_long_histories_are_gathered_in_two_steps(spark, monkeypatch):
    monkeypatch.setattr(P, "RUN", 4)
    counts = {1: 9, 2: 4, 3: 0, None: 5}
    profiles = spark.createDataFrame([(camis, f"name {camis}") for camis in counts], "camis long, dba string")
    history = spark.createDataFrame([(camis, pos) for camis, n in counts.items() for pos in range(n, 0, -1)], "camis long, pos int")
    nested = P.nest_history(profiles, history, F.col("pos"))
    plan = nested._jdf.queryExecution().executedPlan().toString()
    want = {camis: (f"name {camis}", list(range(1, n + 1)) or None) for camis, n in counts.items()}
    assert {r.camis: (r.dba, r.violations) for r in nested.collect()} == want
    # Runs are dealt to a fixed number of tasks before any is put together, and short histories take one shuffle.
    assert plan.count("REPARTITION_BY_NUM") == 1 and plan.count("Exchange") == 3


def test_histories_are_collected_without_folded_profiles(spark, sf0001):
    files = jobs.collect_history(spark, sf0001).inputFiles()
    assert files and all("/history/" in f for f in files)
