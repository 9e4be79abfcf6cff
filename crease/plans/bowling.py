"""Bowling and fielding-side reports over the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.rates import economy_rate
from crease.plans.batting import TOP_K, _ranked
from crease.plans.warehouse import WAREHOUSE_TABLES_SQL, Warehouse


def top_wicket_takers(w: Warehouse, k: int = TOP_K) -> DataFrame:
    """The k players with the most wickets credited to them as bowler."""
    totals = w.player_stats.filter(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.sum("wickets").alias("wickets"),
        F.sum("runs_given").alias("runs_given"),
        F.sum("balls_bowled").alias("balls_bowled"),
    )
    order = [F.col("wickets").desc(), F.col("runs_given").asc(), F.col("player_id").asc()]
    top = _ranked(totals.orderBy(*order).limit(k), order)
    named = top.join(w.player_ids.select("player_id", "player_name", "team"), "player_id", "left")
    return named.select("rank", "player_id", "player_name", "team", "wickets", "runs_given", "balls_bowled")


def player_career_bowling(w: Warehouse) -> DataFrame:
    """Career bowling per player: matches, balls, runs, extras, wickets, best and economy."""
    bowled = w.player_stats.filter(F.col("player_id").isNotNull() & (F.col("balls_bowled") > 0))
    career = bowled.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("balls_bowled").alias("balls"),
        F.sum("runs_given").alias("runs_given"),
        F.sum("extras").alias("extras"),
        F.sum("wickets").alias("wickets"),
        F.max("wickets").alias("best_wickets"),
    )
    return career.withColumn("economy_rate", economy_rate(F.col("runs_given"), F.col("balls")))


def dot_ball_share(w: Warehouse) -> DataFrame:
    """Per bowler: deliveries, those with nothing scored, and their share."""
    dot = (F.col("runs_off_bat") == 0) & (F.col("extras") == 0)
    counts = w.deliveries.filter(F.col("bowler").isNotNull()).groupBy("bowler").agg(
        F.count(F.lit(1)).alias("balls"), F.count_if(dot).alias("dots")
    )
    return counts.withColumn("dot_share", F.col("dots") / F.col("balls"))


def dismissal_type_breakdown(w: Warehouse) -> DataFrame:
    """Dismissals per fielding side and kind, kinds taken exactly as written."""
    return (
        w.deliveries.filter(F.col("wicket_type") != "N/A")
        .groupBy("bowling_team", "wicket_type")
        .agg(F.count(F.lit(1)).alias("dismissals"))
    )


def extras_by_bowling_team(w: Warehouse) -> DataFrame:
    """Extras conceded per fielding side, by kind, with their total and the deliveries."""
    return w.deliveries.groupBy("bowling_team").agg(
        F.sum("wides").alias("wides"),
        F.sum("noballs").alias("noballs"),
        F.sum("byes").alias("byes"),
        F.sum("legbyes").alias("legbyes"),
        F.sum("extras").cast("bigint").alias("extras"),
        F.count(F.lit(1)).alias("balls"),
    )


def bowler_best_figures(w: Warehouse) -> DataFrame:
    """Each bowler's best match: most wickets, then fewest runs, then smallest match key."""
    bowled = w.player_stats.filter(
        F.col("player_id").isNotNull() & F.col("match_id").isNotNull() & (F.col("balls_bowled") > 0)
    )
    best = bowled.groupBy("player_id").agg(
        F.min(F.struct((-F.col("wickets")).alias("w"), F.col("runs_given").alias("r"), F.col("match_id").alias("m"))).alias("b")
    )
    return best.select(
        "player_id",
        F.col("b.m").alias("match_id"),
        (-F.col("b.w")).alias("wickets"),
        F.col("b.r").alias("runs_given"),
    )


def run_top_wicket_takers(spark: SparkSession, root: str) -> DataFrame:
    return top_wicket_takers(Warehouse.from_parquet(spark, root))


def run_player_career_bowling(spark: SparkSession, root: str) -> DataFrame:
    return player_career_bowling(Warehouse.from_parquet(spark, root))


def run_dot_ball_share(spark: SparkSession, root: str) -> DataFrame:
    return dot_ball_share(Warehouse.from_parquet(spark, root))


def run_dismissal_type_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return dismissal_type_breakdown(Warehouse.from_parquet(spark, root))


def run_extras_by_bowling_team(spark: SparkSession, root: str) -> DataFrame:
    return extras_by_bowling_team(Warehouse.from_parquet(spark, root))


def run_bowler_best_figures(spark: SparkSession, root: str) -> DataFrame:
    return bowler_best_figures(Warehouse.from_parquet(spark, root))


# The same reports in plain SQL (DuckDB dialect), for tests.

TOP_WICKET_TAKERS_SQL = WAREHOUSE_TABLES_SQL + """
, totals AS (
  SELECT player_id, CAST(sum(wickets) AS BIGINT) AS wickets, CAST(sum(runs_given) AS BIGINT) AS runs_given,
         CAST(sum(balls_bowled) AS BIGINT) AS balls_bowled
  FROM player_stats WHERE player_id IS NOT NULL GROUP BY player_id)
SELECT CAST(row_number() OVER (ORDER BY t.wickets DESC, t.runs_given, t.player_id) AS INTEGER) AS rank,
       t.player_id, p.player_name, p.team, t.wickets, t.runs_given, t.balls_bowled
FROM totals t LEFT JOIN players p USING (player_id)
ORDER BY t.wickets DESC, t.runs_given, t.player_id LIMIT 10
"""

PLAYER_CAREER_BOWLING_SQL = WAREHOUSE_TABLES_SQL + """
SELECT player_id, count(*) AS matches, CAST(sum(balls_bowled) AS BIGINT) AS balls,
       CAST(sum(runs_given) AS BIGINT) AS runs_given, CAST(sum(extras) AS BIGINT) AS extras,
       CAST(sum(wickets) AS BIGINT) AS wickets, max(wickets) AS best_wickets,
       CAST(round(CAST(CAST(sum(runs_given) / (sum(balls_bowled) / 6) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) AS economy_rate
FROM player_stats WHERE player_id IS NOT NULL AND balls_bowled > 0 GROUP BY player_id
"""

DOT_BALL_SHARE_SQL = WAREHOUSE_TABLES_SQL + """
SELECT bowler, count(*) AS balls, count(*) FILTER (WHERE runs_off_bat = 0 AND extras = 0) AS dots,
       (count(*) FILTER (WHERE runs_off_bat = 0 AND extras = 0)) / count(*) AS dot_share
FROM deliveries WHERE bowler IS NOT NULL GROUP BY bowler
"""

DISMISSAL_TYPE_BREAKDOWN_SQL = WAREHOUSE_TABLES_SQL + """
SELECT bowling_team, wicket_type, count(*) AS dismissals
FROM deliveries WHERE wicket_type <> 'N/A' GROUP BY bowling_team, wicket_type
"""

EXTRAS_BY_BOWLING_TEAM_SQL = WAREHOUSE_TABLES_SQL + """
SELECT bowling_team, sum(wides) AS wides, sum(noballs) AS noballs, sum(byes) AS byes, sum(legbyes) AS legbyes,
       CAST(sum(extras) AS BIGINT) AS extras, count(*) AS balls
FROM deliveries GROUP BY bowling_team
"""

BOWLER_BEST_FIGURES_SQL = WAREHOUSE_TABLES_SQL + """
SELECT player_id, match_id, wickets, runs_given FROM (
  SELECT player_id, match_id, wickets, runs_given,
         row_number() OVER (PARTITION BY player_id ORDER BY wickets DESC, runs_given, match_id) AS pick
  FROM player_stats WHERE player_id IS NOT NULL AND match_id IS NOT NULL AND balls_bowled > 0)
WHERE pick = 1
"""
