"""Graph and learning jobs over the warehouse: dismissal PageRank, a match-winner model, role clusters."""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.joins import bounded_broadcast
from crease.operators.keys import dense_ids
from crease.plans.warehouse import BOWLER_WICKET_TYPES, Warehouse
from crease.sources.raw import read_parquet_table
from crease.sources.scratch import new_run_folder

DAMPING = 0.85
PAGERANK_TOLERANCE = 1e-10


# --------------------------------------------------------------------------
# PageRank on the dismissal graph
# --------------------------------------------------------------------------


def dismissal_edges(deliveries: DataFrame) -> DataFrame:
    """(src batter, dst bowler, weight): how often the bowler dismissed the batter."""
    dismissed = (
        F.col("striker").isNotNull()
        & F.col("bowler").isNotNull()
        & (F.col("player_dismissed") == F.col("striker"))
        & F.col("wicket_type").isin(*BOWLER_WICKET_TYPES)
    )
    return (
        deliveries.filter(dismissed)
        .groupBy(F.col("striker").alias("src"), F.col("bowler").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def pagerank(
    edges: DataFrame,
    work: str,
    damping: float = DAMPING,
    tolerance: float = PAGERANK_TOLERANCE,
    steps_per_write: int = 10,
) -> DataFrame:
    """Stationary PageRank of a weighted graph by power iteration; scores sum to 1.

    Teleport is uniform over the nodes, transitions are proportional to out
    weight, and nodes without out-edges spread their score uniformly. As that
    spread has the same shape as the teleport, it only scales the scores: they
    are iterated without it and divided by their total at the end. A node
    without in-edges keeps the teleport score and needs no row meanwhile.

    The links are partitioned by source once. ``steps_per_write`` steps run in
    one Spark job before the scores are written under ``work``; then the change
    of the last step tells whether the tolerance is reached. Each step shrinks
    the change by ``damping``, so the number of steps needed is known; scores
    that have not settled by then are an error.
    """
    spark = edges.sparkSession
    names = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
    ids = dense_ids(names, ["node"], "id", work=f"{work}/node-ids")
    ids.write.parquet(f"{work}/ids")
    ids = spark.read.parquet(f"{work}/ids")
    n = ids.count()
    if n == 0:
        return spark.createDataFrame([], "player_name string, score double")

    src_ids = ids.select(F.col("node").alias("src"), F.col("id").alias("src_id"))
    dst_ids = ids.select(F.col("node").alias("dst"), F.col("id").alias("dst_id"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    weighted = edges.join(out_weight, "src").join(src_ids, "src").join(dst_ids, "dst")
    weighted.select("src_id", "dst_id", (F.col("weight") / F.col("_out")).alias("p")).write.parquet(f"{work}/links")
    links = spark.read.parquet(f"{work}/links").repartition("src_id").persist()
    teleport = F.lit((1.0 - damping) / n)

    def step(current: DataFrame) -> DataFrame:
        inflow = links.join(current.select(F.col("id").alias("src_id"), "score"), "src_id", "left")
        flow = F.sum(F.col("p") * F.coalesce("score", teleport))
        return inflow.groupBy(F.col("dst_id").alias("id")).agg((teleport + damping * flow).alias("score"))

    scores = ids.select("id", F.lit(1.0 / n).alias("score"))
    most_steps = math.ceil(math.log(tolerance / 2) / math.log(damping)) + steps_per_write
    for block in range(math.ceil(most_steps / steps_per_write)):
        previous = scores
        for _ in range(steps_per_write - 1):
            previous = step(previous)
        changed = step(previous).join(previous.select("id", F.col("score").alias("_previous")), "id", "left")
        changed.write.parquet(f"{work}/scores-{block}")
        stored = spark.read.parquet(f"{work}/scores-{block}")
        change = stored.agg(F.sum(F.abs(F.col("score") - F.coalesce("_previous", teleport)))).first()[0]
        scores = stored.select("id", "score")
        if change < tolerance:
            break
    else:
        raise RuntimeError(f"PageRank still changes by {change} after {most_steps} steps")
    links.unpersist()
    named = ids.join(scores, "id", "left").select("node", F.coalesce("score", teleport).alias("score"))
    total = named.agg(F.sum("score")).first()[0]
    return named.select(F.col("node").alias("player_name"), (F.col("score") / total).alias("score"))


def batter_bowler_rank(w: Warehouse, work: str) -> DataFrame:
    """PageRank over dismissals (batter -> bowler), so dismissing strong batters counts for more."""
    return pagerank(dismissal_edges(w.deliveries), work)


def run_batter_bowler_rank(spark: SparkSession, root: str) -> DataFrame:
    return batter_bowler_rank(Warehouse.from_parquet(spark, root), new_run_folder(spark, "pagerank"))


# --------------------------------------------------------------------------
# Match-winner model
# --------------------------------------------------------------------------

HOLDOUT_EVERY = 5


def winner_examples(matches_raw: DataFrame, standings_raw: DataFrame) -> DataFrame:
    """Decided match headers with pre-match features and the label "team1 won".

    Features use only the toss, the venue, the match type and both sides'
    standings rankings (a missing rank is flagged and set to the middle).
    """
    ranks = (
        standings_raw.filter(F.col("team").isNotNull() & F.col("ranking").isNotNull())
        .groupBy("team")
        .agg(F.min("ranking").cast("double").alias("rank"))
    )
    decided = matches_raw.filter(
        F.col("match_number").isNotNull() & ((F.col("winner") == F.col("team1")) | (F.col("winner") == F.col("team2")))
    )
    ranks = bounded_broadcast(ranks)
    r1 = ranks.select(F.col("team").alias("team1"), F.col("rank").alias("rank1"))
    r2 = ranks.select(F.col("team").alias("team2"), F.col("rank").alias("rank2"))
    joined = decided.join(r1, "team1", "left").join(r2, "team2", "left")
    middle = F.lit(20.0)
    return joined.select(
        F.col("match_number").cast("bigint").alias("match_number"),
        (F.col("winner") == F.col("team1")).cast("double").alias("label"),
        (F.col("toss_winner") == F.col("team1")).cast("double").alias("toss_team1"),
        F.coalesce("toss_decision", F.lit("unknown")).alias("toss_decision"),
        F.coalesce("match_type", F.lit("unknown")).alias("match_type"),
        F.coalesce("venue", F.lit("unknown")).alias("venue"),
        F.coalesce("rank1", middle).alias("rank1"),
        F.coalesce("rank2", middle).alias("rank2"),
        F.col("rank1").isNull().cast("double").alias("rank1_missing"),
        F.col("rank2").isNull().cast("double").alias("rank2_missing"),
        (F.coalesce("rank2", middle) - F.coalesce("rank1", middle)).alias("rank_gap"),
    )


def winner_model(reg_param: float = 1.0) -> Pipeline:
    categorical = ["toss_decision", "match_type", "venue"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in categorical]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical], outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=["toss_team1", "rank1", "rank2", "rank1_missing", "rank2_missing", "rank_gap"] + [f"{c}_oh" for c in categorical],
        outputCol="raw_features",
    )
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=False, withStd=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0, maxIter=100)
    return Pipeline(stages=[*indexers, encoder, assembler, scaler, model])


# Regularisation strengths tried; the strongest amounts to predicting the training mean.
REG_PARAMS = (0.01, 0.1, 1.0, 10.0, 1000.0)


def match_winner_predictions(matches_raw: DataFrame, standings_raw: DataFrame, folds: int = 3) -> DataFrame:
    """Train on matches whose number is not a multiple of 5, score the rest: P(team1 wins).

    The regularisation strength is chosen by cross-validated log loss on the
    training rows, so a small or uninformative training set falls back
    towards the training mean instead of overfitting.
    """
    examples = winner_examples(matches_raw, standings_raw)
    test = F.col("match_number") % HOLDOUT_EVERY == 0
    pipeline = winner_model()
    regression = pipeline.getStages()[-1]
    grid = ParamGridBuilder().addGrid(regression.regParam, list(REG_PARAMS)).build()
    evaluator = MulticlassClassificationEvaluator(labelCol="label", metricName="logLoss")
    search = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator, numFolds=folds, seed=7, parallelism=4)
    fitted = search.fit(examples.filter(~test)).bestModel
    scored = fitted.transform(examples.filter(test))
    return scored.select("match_number", vector_to_array("probability")[1].alias("p_team1_win"))


def run_match_winner_model(spark: SparkSession, root: str) -> DataFrame:
    return match_winner_predictions(read_parquet_table(spark, root, "matches_raw"), read_parquet_table(spark, root, "standings_raw"))


# --------------------------------------------------------------------------
# Playing-style clusters
# --------------------------------------------------------------------------

ROLE_CLUSTERS = 4
#: k-means settles long before this many iterations; reaching them is an error.
CLUSTER_ITERATIONS = 1000


def career_profiles(w: Warehouse) -> DataFrame:
    """Per player: career batting and bowling figures as rates per match played.

    A rate per ball is that of all players together for one who never faced (or bowled) a ball, so
    that having no record counts neither for nor against them.
    """
    stats = w.player_stats.filter(F.col("player_id").isNotNull() & F.col("match_id").isNotNull())
    careers = stats.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("runs_scored").alias("runs"),
        F.sum("balls_faced").alias("balls_faced"),
        F.sum("fours").alias("fours"),
        F.sum("sixes").alias("sixes"),
        F.sum("balls_bowled").alias("balls_bowled"),
        F.sum("runs_given").alias("runs_given"),
        F.sum("wickets").alias("wickets"),
    )
    totals = careers.agg(*(F.sum(c).alias(c) for c in ("runs", "fours", "sixes", "balls_faced", "runs_given", "balls_bowled")))

    def per_ball(count, balls: str):
        return F.coalesce(F.try_divide(count, F.col(balls)), F.lit(0.0))

    usual = totals.select(
        per_ball(F.col("runs"), "balls_faced").alias("_runs"),
        per_ball(F.col("fours") + F.col("sixes"), "balls_faced").alias("_boundaries"),
        per_ball(F.col("runs_given"), "balls_bowled").alias("_conceded"),
    )

    def per_match(c: str):
        return (F.col(c) / F.col("matches")).alias(f"{c}_per_match")

    return careers.join(F.broadcast(usual)).select(
        "player_id", "matches",
        per_match("runs"), per_match("balls_faced"), per_match("balls_bowled"), per_match("wickets"),
        F.coalesce(F.try_divide("runs", "balls_faced"), "_runs").alias("runs_per_ball"),
        F.coalesce(F.try_divide(F.col("fours") + F.col("sixes"), "balls_faced"), "_boundaries").alias("boundaries_per_ball"),
        F.coalesce(F.try_divide("runs_given", "balls_bowled"), "_conceded").alias("conceded_per_ball"),
    )


PROFILE_FEATURES = [
    "runs_per_match", "balls_faced_per_match", "balls_bowled_per_match", "wickets_per_match",
    "runs_per_ball", "boundaries_per_ball", "conceded_per_ball",
]


def player_role_clusters(w: Warehouse, k: int = ROLE_CLUSTERS, seed: int = 7) -> DataFrame:
    """Players grouped into k playing styles by k-means on standardised career profiles.

    Each cluster is labelled by what its centre does most: a batting-heavy
    centre is 'batting', a bowling-heavy one 'bowling', a centre high in both
    'all-round', and one low in both 'occasional'. Clusters that don't settle are an error.
    """
    stored = new_run_folder(w.spark, "career-profiles")
    career_profiles(w).write.parquet(stored)
    profiles = w.spark.read.parquet(stored)
    assembler = VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=CLUSTER_ITERATIONS)
    fitted = Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles)
    if fitted.stages[-1].summary.numIter >= CLUSTER_ITERATIONS:
        raise RuntimeError(f"The clusters have not settled after {CLUSTER_ITERATIONS} iterations")
    assigned = fitted.transform(profiles)
    centres = assigned.groupBy("cluster").agg(
        F.avg("balls_faced_per_match").alias("_bat"), F.avg("balls_bowled_per_match").alias("_bowl")
    )
    overall = profiles.agg(
        F.avg("balls_faced_per_match").alias("_all_bat"), F.avg("balls_bowled_per_match").alias("_all_bowl")
    ).first()
    bat_high = F.col("_bat") >= F.lit(float(overall["_all_bat"] or 0.0))
    bowl_high = F.col("_bowl") >= F.lit(float(overall["_all_bowl"] or 0.0))
    style = (
        F.when(bat_high & bowl_high, "all-round").when(bat_high, "batting").when(bowl_high, "bowling").otherwise("occasional")
    )
    labels = centres.select("cluster", style.alias("style"))
    named = assigned.join(F.broadcast(labels), "cluster").join(w.player_ids.select("player_id", "player_name"), "player_id", "left")
    return named.select(
        "player_id", "player_name", F.col("cluster").cast("int").alias("cluster"), "style", "matches", *PROFILE_FEATURES
    )


def run_player_role_clusters(spark: SparkSession, root: str) -> DataFrame:
    return player_role_clusters(Warehouse.from_parquet(spark, root))
