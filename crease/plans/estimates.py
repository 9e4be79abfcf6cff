"""Cheap approximate answers with stated error bounds.

Both use Spark's mergeable sketches: HyperLogLog++ for distinct counts and
the Greenwald-Khanna summary behind ``percentile_approx`` for quantiles.
Sketches are built per partition and merged, so the cost is one pass and a
tiny shuffle whatever the data size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.plans.teams import innings_totals
from crease.plans.warehouse import Warehouse
from crease.sources.raw import read_parquet_table

# HyperLogLog++ relative standard deviation; 1% keeps every estimate well
# inside a 5% error bound (five standard deviations).
DISTINCT_RSD = 0.01
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
# percentile_approx accuracy: the rank error is at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000


def approx_distinct_batters(deliveries_raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per batting team, an estimate of the distinct names at either end of the pitch."""
    names = deliveries_raw.select("batting_team", F.explode(F.array("striker", "non_striker")).alias("name"))
    return names.groupBy("batting_team").agg(
        F.approx_count_distinct("name", rsd).cast("double").alias("approx_players")
    )


def approx_innings_quantiles(
    w: Warehouse, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate quantiles of innings totals, each a value taken from the data."""
    totals = innings_totals(w)
    levels = [float(q) for q in quantiles]
    one = totals.agg(F.percentile_approx("runs", levels, accuracy).alias("values"))
    return one.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in levels]).alias("q"), F.col("values").alias("runs")))
    ).select(F.col("q").cast("double").alias("q"), F.col("runs").cast("bigint").alias("runs"))


def run_approx_distinct_players_per_team(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_batters(read_parquet_table(spark, root, "deliveries_raw"))


def run_approx_innings_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_innings_quantiles(Warehouse.from_parquet(spark, root))


# Exact answers in plain SQL (DuckDB dialect), for checking the error bounds.

EXACT_DISTINCT_BATTERS_SQL = """
SELECT batting_team, count(DISTINCT name) AS players
FROM (SELECT batting_team, striker AS name FROM deliveries_raw UNION ALL SELECT batting_team, non_striker FROM deliveries_raw)
GROUP BY batting_team
"""
