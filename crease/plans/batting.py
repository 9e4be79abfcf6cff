"""Batting reports over the warehouse tables.

All of them aggregate the cleaned deliveries or the player_stats fact with
map-side partial aggregation; top-k reports use ``orderBy().limit()``, which
Spark runs as a per-partition top-k merged once, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.functions.rates import strike_rate
from crease.operators.windows import trailing_mean
from crease.plans.warehouse import BOWLER_WICKET_TYPES, WAREHOUSE_TABLES_SQL, Warehouse

TOP_K = 10


def _ranked(top: DataFrame, order: list) -> DataFrame:
    """Number the (at most k) rows of a top-k result 1..k in ``order``."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_run_scorers(w: Warehouse, k: int = TOP_K) -> DataFrame:
    """The k players with the most runs off the bat, with the matches they batted in."""
    stats = w.player_stats.filter(F.col("player_id").isNotNull())
    totals = stats.groupBy("player_id").agg(
        F.sum("runs_scored").alias("runs"),
        F.count_distinct(F.when(F.col("balls_faced") > 0, F.col("match_id"))).alias("matches"),
    )
    order = [F.col("runs").desc(), F.col("player_id").asc()]
    top = _ranked(totals.orderBy(*order).limit(k), order)
    named = top.join(w.player_ids.select("player_id", "player_name", "team"), "player_id", "left")
    return named.select("rank", "player_id", "player_name", "team", "runs", "matches")


def player_career_batting(w: Warehouse) -> DataFrame:
    """Career batting per player: innings, runs, balls, boundaries, best and strike rate."""
    batted = w.player_stats.filter(F.col("player_id").isNotNull() & (F.col("balls_faced") > 0))
    career = batted.groupBy("player_id").agg(
        F.count(F.lit(1)).alias("innings"),
        F.sum("runs_scored").alias("runs"),
        F.sum("balls_faced").alias("balls"),
        F.sum("fours").alias("fours"),
        F.sum("sixes").alias("sixes"),
        F.max("runs_scored").alias("highest"),
    )
    return career.withColumn("strike_rate", strike_rate(F.col("runs"), F.col("balls")))


def batter_scorecard(w: Warehouse) -> DataFrame:
    """Per match innings and batter: runs, balls, boundaries and how they were out.

    The dismissal is looked up among the innings' wickets by the dismissed
    player's name (a run-out at the other end counts), the smallest kind
    winning; 'not out' without one. Both sides aggregate on the same keys, so
    the join needs no further shuffle.
    """
    d = w.deliveries.filter(F.col("match_id").isNotNull())
    runs = F.col("runs_off_bat")
    batting = d.filter(F.col("striker").isNotNull()).groupBy(
        "match_id", "innings", F.col("striker").alias("batter")
    ).agg(
        F.sum(runs).cast("bigint").alias("runs"),
        F.count(F.lit(1)).alias("balls"),
        F.count_if(runs == 4).alias("fours"),
        F.count_if(runs == 6).alias("sixes"),
    )
    outs = d.filter(F.col("wicket_type") != "N/A").groupBy(
        "match_id", "innings", F.col("player_dismissed").alias("batter")
    ).agg(F.min("wicket_type").alias("how_out"))
    card = batting.join(outs, ["match_id", "innings", "batter"], "left")
    return card.withColumn("how_out", F.coalesce(F.col("how_out"), F.lit("not out"))).select(
        "match_id", "innings", "batter", "runs", "balls", "fours", "sixes", "how_out"
    )


def boundary_share(w: Warehouse) -> DataFrame:
    """Per batter: runs off the bat, runs from fours and sixes, and their share."""
    runs = F.col("runs_off_bat")
    totals = w.deliveries.filter(F.col("striker").isNotNull()).groupBy(F.col("striker").alias("batter")).agg(
        F.sum(runs).cast("bigint").alias("runs"),
        F.coalesce(F.sum(F.when(runs.isin(4, 6), runs)), F.lit(0)).cast("bigint").alias("boundary_runs"),
    )
    return totals.withColumn(
        "boundary_share", F.when(F.col("runs") != 0, F.col("boundary_runs") / F.col("runs"))
    )


def batter_vs_bowler(w: Warehouse) -> DataFrame:
    """Every batter against every bowler, all matches pooled: balls, runs, dismissals."""
    d = w.deliveries.filter(F.col("striker").isNotNull() & F.col("bowler").isNotNull())
    dismissed = (F.col("player_dismissed") == F.col("striker")) & F.col("wicket_type").isin(*BOWLER_WICKET_TYPES)
    return d.groupBy(F.col("striker").alias("batter"), "bowler").agg(
        F.count(F.lit(1)).alias("balls"),
        F.sum("runs_off_bat").cast("bigint").alias("runs"),
        F.count_if(dismissed).alias("dismissals"),
    )


def partnerships(w: Warehouse) -> DataFrame:
    """Runs (bat plus extras) and balls per unordered pair of batters, per match innings."""
    d = w.deliveries.filter(
        F.col("match_id").isNotNull() & F.col("striker").isNotNull() & F.col("non_striker").isNotNull()
    )
    return d.groupBy(
        "match_id",
        "innings",
        F.least("striker", "non_striker").alias("player_a"),
        F.greatest("striker", "non_striker").alias("player_b"),
    ).agg(
        F.sum(F.col("runs_off_bat") + F.col("extras")).cast("bigint").alias("runs"),
        F.count(F.lit(1)).alias("balls"),
    )


def match_dates(matches: DataFrame) -> DataFrame:
    """match_id -> the earliest valid 'dd/MM/yy' date (years 20yy) among its header rows."""
    text = F.col("date")
    iso = F.concat(F.lit("20"), F.substring(text, 7, 2), F.lit("-"), F.substring(text, 4, 2), F.lit("-"), F.substring(text, 1, 2))
    parsed = F.when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{2}$"), F.try_to_date(iso, "yyyy-MM-dd"))
    return (
        matches.filter(F.col("match_id").isNotNull())
        .select("match_id", parsed.alias("match_date"))
        .filter(F.col("match_date").isNotNull())
        .groupBy("match_id")
        .agg(F.min("match_date").alias("match_date"))
    )


def player_rolling_form(w: Warehouse, window_matches: int = 5) -> DataFrame:
    """Each batter's runs per dated match and the mean of that and the previous four.

    The trailing mean never puts all of one player's matches in one task, so
    a player with an outsized share of the rows does not stall the job.
    """
    batted = w.player_stats.filter(F.col("player_id").isNotNull() & (F.col("balls_faced") > 0))
    dated = batted.join(match_dates(w.matches), "match_id").select("player_id", "match_id", "match_date", "runs_scored")
    return trailing_mean(dated, "player_id", ["match_date", "match_id"], "runs_scored", window_matches, "form_runs")


def milestone_innings(w: Warehouse) -> DataFrame:
    """Fifties (50-99) and hundreds (100+) per player, one match's runs being one score."""
    runs = F.col("runs_scored")
    counts = w.player_stats.filter(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.count_if((runs >= 50) & (runs <= 99)).alias("fifties"),
        F.count_if(runs >= 100).alias("hundreds"),
    )
    return counts.filter((F.col("fifties") > 0) | (F.col("hundreds") > 0))


def duck_dismissals(w: Warehouse) -> DataFrame:
    """Per batter, innings in which they were out (not retired hurt) without scoring."""
    card = batter_scorecard(w)
    ducks = card.filter((F.col("runs") == 0) & ~F.col("how_out").isin("not out", "retired hurt"))
    return ducks.groupBy("batter").agg(F.count(F.lit(1)).alias("ducks"))


def highest_individual_scores(w: Warehouse, k: int = TOP_K) -> DataFrame:
    """The k highest single-match scores with balls faced and strike rate."""
    stats = w.player_stats.filter(F.col("match_id").isNotNull() & F.col("player_id").isNotNull())
    order = [F.col("runs_scored").desc(), F.col("balls_faced").asc(), F.col("player_id").asc(), F.col("match_id").asc()]
    top = _ranked(stats.orderBy(*order).limit(k), order)
    named = top.join(w.player_ids.select("player_id", "player_name"), "player_id", "left")
    return named.select("rank", "match_id", "player_id", "player_name", "runs_scored", "balls_faced", "strike_rate")


# Runners over raw Parquet inputs under ``root``.


def run_top_run_scorers(spark: SparkSession, root: str) -> DataFrame:
    return top_run_scorers(Warehouse.from_parquet(spark, root))


def run_player_career_batting(spark: SparkSession, root: str) -> DataFrame:
    return player_career_batting(Warehouse.from_parquet(spark, root))


def run_batter_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return batter_scorecard(Warehouse.from_parquet(spark, root))


def run_boundary_share(spark: SparkSession, root: str) -> DataFrame:
    return boundary_share(Warehouse.from_parquet(spark, root))


def run_batter_vs_bowler(spark: SparkSession, root: str) -> DataFrame:
    return batter_vs_bowler(Warehouse.from_parquet(spark, root))


def run_partnerships(spark: SparkSession, root: str) -> DataFrame:
    return partnerships(Warehouse.from_parquet(spark, root))


def run_player_rolling_form(spark: SparkSession, root: str) -> DataFrame:
    return player_rolling_form(Warehouse.from_parquet(spark, root))


def run_milestone_innings(spark: SparkSession, root: str) -> DataFrame:
    return milestone_innings(Warehouse.from_parquet(spark, root))


def run_duck_dismissals(spark: SparkSession, root: str) -> DataFrame:
    return duck_dismissals(Warehouse.from_parquet(spark, root))


def run_highest_individual_scores(spark: SparkSession, root: str) -> DataFrame:
    return highest_individual_scores(Warehouse.from_parquet(spark, root))


# The same reports in plain SQL (DuckDB dialect), for tests.

_ROUND2 = "CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)"

TOP_RUN_SCORERS_SQL = WAREHOUSE_TABLES_SQL + """
, totals AS (
  SELECT player_id, sum(runs_scored) AS runs, count(DISTINCT CASE WHEN balls_faced > 0 THEN match_id END) AS matches
  FROM player_stats WHERE player_id IS NOT NULL GROUP BY player_id)
SELECT CAST(row_number() OVER (ORDER BY t.runs DESC, t.player_id) AS INTEGER) AS rank, t.player_id,
       p.player_name, p.team, CAST(t.runs AS BIGINT) AS runs, t.matches
FROM totals t LEFT JOIN players p USING (player_id)
ORDER BY t.runs DESC, t.player_id LIMIT 10
"""

PLAYER_CAREER_BATTING_SQL = WAREHOUSE_TABLES_SQL + f"""
SELECT player_id, count(*) AS innings, CAST(sum(runs_scored) AS BIGINT) AS runs, CAST(sum(balls_faced) AS BIGINT) AS balls,
       CAST(sum(fours) AS BIGINT) AS fours, CAST(sum(sixes) AS BIGINT) AS sixes, max(runs_scored) AS highest,
       CASE WHEN sum(balls_faced) > 0 THEN {_ROUND2.format(x="sum(runs_scored) / sum(balls_faced) * 100")} ELSE 0.0 END AS strike_rate
FROM player_stats WHERE player_id IS NOT NULL AND balls_faced > 0 GROUP BY player_id
"""

SCORECARD_SQL_CTES = """
, card AS (
  SELECT match_id, innings, striker AS batter, CAST(sum(runs_off_bat) AS BIGINT) AS runs, count(*) AS balls,
         count(*) FILTER (WHERE runs_off_bat = 4) AS fours, count(*) FILTER (WHERE runs_off_bat = 6) AS sixes
  FROM deliveries WHERE match_id IS NOT NULL AND striker IS NOT NULL GROUP BY ALL),
outs AS (
  SELECT match_id, innings, player_dismissed AS batter, min(wicket_type) AS how_out
  FROM deliveries WHERE match_id IS NOT NULL AND wicket_type <> 'N/A' GROUP BY ALL),
scorecard AS (
  SELECT c.match_id, c.innings, c.batter, c.runs, c.balls, c.fours, c.sixes, coalesce(o.how_out, 'not out') AS how_out
  FROM card c LEFT JOIN outs o ON c.match_id = o.match_id AND c.innings = o.innings AND c.batter = o.batter)
"""

BATTER_SCORECARD_SQL = WAREHOUSE_TABLES_SQL + SCORECARD_SQL_CTES + "SELECT * FROM scorecard"

BOUNDARY_SHARE_SQL = WAREHOUSE_TABLES_SQL + """
SELECT batter, runs, boundary_runs, CASE WHEN runs <> 0 THEN boundary_runs / runs END AS boundary_share
FROM (SELECT striker AS batter, CAST(sum(runs_off_bat) AS BIGINT) AS runs,
             CAST(coalesce(sum(runs_off_bat) FILTER (WHERE runs_off_bat IN (4, 6)), 0) AS BIGINT) AS boundary_runs
      FROM deliveries WHERE striker IS NOT NULL GROUP BY striker)
"""

BATTER_VS_BOWLER_SQL = WAREHOUSE_TABLES_SQL + """
SELECT striker AS batter, bowler, count(*) AS balls, CAST(sum(runs_off_bat) AS BIGINT) AS runs,
       count(*) FILTER (WHERE player_dismissed = striker AND wicket_type IN
             ('bowled', 'caught', 'lbw', 'stumped', 'caught and bowled', 'hit wicket')) AS dismissals
FROM deliveries WHERE striker IS NOT NULL AND bowler IS NOT NULL GROUP BY striker, bowler
"""

PARTNERSHIPS_SQL = WAREHOUSE_TABLES_SQL + """
SELECT match_id, innings, least(striker, non_striker) AS player_a, greatest(striker, non_striker) AS player_b,
       CAST(sum(runs_off_bat + extras) AS BIGINT) AS runs, count(*) AS balls
FROM deliveries WHERE match_id IS NOT NULL AND striker IS NOT NULL AND non_striker IS NOT NULL
GROUP BY ALL
"""

MATCH_DATES_SQL = """
, match_dates AS (
  SELECT match_id, min(d) AS match_date FROM (
    SELECT match_id, CASE WHEN regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{2}')
           THEN TRY_CAST(TRY_STRPTIME('20' || substr(date, 7, 2) || '-' || substr(date, 4, 2) || '-' || substr(date, 1, 2), '%Y-%m-%d') AS DATE) END AS d
    FROM matches WHERE match_id IS NOT NULL)
  WHERE d IS NOT NULL GROUP BY match_id)
"""

PLAYER_ROLLING_FORM_SQL = WAREHOUSE_TABLES_SQL + MATCH_DATES_SQL + """
SELECT s.player_id, s.match_id, d.match_date, s.runs_scored,
       avg(s.runs_scored) OVER (PARTITION BY s.player_id ORDER BY d.match_date, s.match_id
                                ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS form_runs
FROM player_stats s JOIN match_dates d USING (match_id)
WHERE s.player_id IS NOT NULL AND s.balls_faced > 0
"""

MILESTONE_INNINGS_SQL = WAREHOUSE_TABLES_SQL + """
SELECT * FROM (
  SELECT player_id, count(*) FILTER (WHERE runs_scored BETWEEN 50 AND 99) AS fifties,
         count(*) FILTER (WHERE runs_scored >= 100) AS hundreds
  FROM player_stats WHERE player_id IS NOT NULL GROUP BY player_id)
WHERE fifties > 0 OR hundreds > 0
"""

DUCK_DISMISSALS_SQL = WAREHOUSE_TABLES_SQL + SCORECARD_SQL_CTES + """
SELECT batter, count(*) AS ducks FROM scorecard
WHERE runs = 0 AND how_out NOT IN ('not out', 'retired hurt') GROUP BY batter
"""

HIGHEST_INDIVIDUAL_SCORES_SQL = WAREHOUSE_TABLES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY s.runs_scored DESC, s.balls_faced, s.player_id, s.match_id) AS INTEGER) AS rank,
       s.match_id, s.player_id, p.player_name, s.runs_scored, s.balls_faced, s.strike_rate
FROM player_stats s LEFT JOIN players p USING (player_id)
WHERE s.match_id IS NOT NULL AND s.player_id IS NOT NULL
ORDER BY s.runs_scored DESC, s.balls_faced, s.player_id, s.match_id LIMIT 10
"""
