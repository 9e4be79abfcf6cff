"""The chance that the side batting second wins, learned from the state of past chases."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.operators.rows import distinct_rows
from crease.sources.raw import read_parquet_table
from crease.sources.scratch import new_run_folder

# Matches whose number divides by this are held out and scored; the others teach the model.
HOLDOUT_EVERY = 5
REGULARISATION = 0.005


def chase_states(deliveries_raw: DataFrame) -> DataFrame:
    """The state of each chase before every over: (match_id, over, runs_needed, wickets_lost, won).

    A chase is the second innings of a match that has both. Its target is one more than the first
    innings' runs. States with the target already reached are left out. Resent rows count once.
    Deliveries are summed by over before any ordering, so a match has a hundred rows at most there.
    """
    balls = distinct_rows(deliveries_raw.filter(F.col("match_id").isNotNull() & F.col("innings").isin(1, 2)))
    wicket = F.col("wicket_type").isNotNull() & ~F.col("wicket_type").isin("", "retired hurt")
    overs = balls.groupBy("match_id", "innings", F.floor("ball").cast("int").alias("over")).agg(
        F.sum(F.col("runs_off_bat") + F.col("extras")).alias("runs"), F.count_if(wicket).alias("wickets")
    )
    match = Window.partitionBy("match_id")
    earlier = Window.partitionBy("match_id", "innings").orderBy("over").rowsBetween(Window.unboundedPreceding, -1)
    first, second = F.col("innings") == 1, F.col("innings") == 2
    target = F.sum(F.when(first, F.col("runs"))).over(match) + 1
    placed = overs.select(
        "match_id", "innings", "over", target.alias("target"),
        F.sum(F.when(second, F.col("runs"))).over(match).alias("chased"),
        F.coalesce(F.sum("runs").over(earlier), F.lit(0)).alias("scored"),
        F.coalesce(F.sum("wickets").over(earlier), F.lit(0)).alias("wickets_lost"),
    )
    states = placed.filter(second & F.col("target").isNotNull()).select(
        "match_id", "over", (F.col("target") - F.col("scored")).cast("bigint").alias("runs_needed"),
        F.col("wickets_lost").cast("bigint").alias("wickets_lost"), (F.col("chased") >= F.col("target")).alias("won"),
    )
    return states.filter("runs_needed > 0")


def _with_features(states: DataFrame, overs: int) -> DataFrame:
    """What decides a chase of sums of many overs: runs needed and overs left, in units of their spread."""
    left = F.greatest(F.lit(overs) - F.col("over"), F.lit(1)).cast("double")
    spread = F.sqrt(left)
    return states.withColumns({
        "_spread": spread,
        "_needed": F.col("runs_needed") / spread,
        "_lost": F.col("wickets_lost").cast("double"),
        "_lost_early": F.col("wickets_lost") * spread,
        "_rate": F.least(F.col("runs_needed") / left, F.lit(36.0)),
    })


def chase_win_probability(states: DataFrame, holdout_every: int = HOLDOUT_EVERY) -> DataFrame:
    """p_win for every state of the held-out matches, from a logistic model of the other matches.

    The chance depends on the over, the runs needed and the wickets lost alone. Without any other
    match it is one half.
    """
    held_out = F.col("match_id") % holdout_every == 0
    training = states.filter(~held_out)
    overs = training.agg(F.max("over")).first()[0]
    wanted = states.filter(held_out)
    if overs is None:
        return wanted.select("match_id", "over", "runs_needed", "wickets_lost", F.lit(0.5).alias("p_win"))
    features = ["_spread", "_needed", "_lost", "_lost_early", "_rate"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True),
        LogisticRegression(featuresCol="_features", labelCol="_label", probabilityCol="_chance", regParam=REGULARISATION),
    ]).fit(_with_features(training, overs + 1).withColumn("_label", F.col("won").cast("double")))
    scored = model.transform(_with_features(wanted, overs + 1))
    return scored.select("match_id", "over", "runs_needed", "wickets_lost", vector_to_array("_chance")[1].alias("p_win"))


def run_chase_win_probability(spark: SparkSession, root: str) -> DataFrame:
    path = new_run_folder(spark, "chase-states")
    chase_states(read_parquet_table(spark, root, "deliveries_raw")).write.parquet(path)
    return chase_win_probability(spark.read.parquet(path))


# The states of the held-out matches in plain SQL (DuckDB dialect), for tests.
CHASE_STATES_SQL = """
WITH balls AS (SELECT DISTINCT * FROM deliveries_raw WHERE match_id IS NOT NULL AND innings IN (1, 2)),
totals AS (
  SELECT match_id, sum(runs_off_bat + extras) FILTER (WHERE innings = 1) + 1 AS target,
         sum(runs_off_bat + extras) FILTER (WHERE innings = 2) AS chased
  FROM balls GROUP BY match_id),
overs AS (SELECT DISTINCT match_id, CAST(floor(ball) AS INTEGER) AS over FROM balls WHERE innings = 2),
states AS (
  SELECT o.match_id, o.over, t.chased >= t.target AS won,
         t.target - coalesce(sum(b.runs_off_bat + b.extras), 0) AS runs_needed,
         count(b.match_id) FILTER (WHERE b.wicket_type NOT IN ('', 'retired hurt')) AS wickets_lost
  FROM overs o JOIN totals t ON o.match_id = t.match_id AND t.target IS NOT NULL
  LEFT JOIN balls b ON b.match_id = o.match_id AND b.innings = 2 AND floor(b.ball) < o.over
  GROUP BY o.match_id, o.over, t.chased, t.target)
SELECT match_id, over, CAST(runs_needed AS BIGINT) AS runs_needed, wickets_lost, won FROM states WHERE runs_needed > 0
"""
