"""Repeated rows: found by their hashes, compared as whole rows."""

import pytest

from compare import spark_rows
from crease.operators import rows
from crease.plans import warehouse as wh

# Made-up rows with NULLs, both zeros, copies, and one row that only other columns tell apart.
ROWS = [(None, "a", 0.0), ("a", None, 0.0), (None, "a", -0.0), ("b", "c", 1.5), ("b", "c", 1.5), ("b", "c", None), ("d", "", 2.0)]
SCHEMA = "x string, y string, z double"


@pytest.mark.parametrize("max_hashes", [0, 100])
def test_distinct_new_and_repeated_rows(spark, max_hashes):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert spark_rows(rows.distinct_rows(df, max_hashes)) == spark_rows(df.distinct())
    copies = rows.repeated_rows(df, "n", max_hashes).collect()
    assert sorted((r["y"], r["z"], r["n"]) for r in copies) == [("a", 0.0, 2), ("c", 1.5, 2)]
    earlier = spark.createDataFrame([("b", "c", None), (None, "a", 0.0), ("e", "e", 1.0)], SCHEMA)
    new = rows.new_rows(df, earlier, max_hashes).collect()
    assert sorted(tuple(map(str, r)) for r in new) == [("a", "None", "0.0"), ("b", "c", "1.5"), ("d", "", "2.0")]


def test_rows_without_a_copy_are_not_shuffled(spark):
    plan = rows.distinct_rows(spark.range(1000).withColumn("text", wh.F.lit("wide")))._jdf.queryExecution().executedPlan()
    single = plan.toString().split("Union")[1].split("HashAggregate")[0]
    assert "LeftAnti" in single and "Exchange hashpartitioning" not in single


def test_deliveries_are_not_sorted_for_the_players_teams(spark, small_root):
    """The step next to the scan, which sees all deliveries, aggregates by hash."""
    appearances = wh.player_appearances(spark.read.parquet(f"{small_root}/deliveries_raw.parquet"))
    plan = wh.smallest_team(appearances)._jdf.queryExecution().executedPlan().toString()
    steps = [line for line in plan.splitlines() if "Aggregate(" in line or "Sort [" in line]
    assert "HashAggregate" in steps[-1]
    least = {r["player_name"]: r["team"] for r in wh.smallest_team(appearances).collect()}
    for r in appearances.select("player_name", "team").distinct().collect():
        assert least[r["player_name"]] <= r["team"]
