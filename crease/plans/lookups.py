"""Key lookups and per-match building blocks of the warehouse, as reports of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.functions.keys import state_code
from crease.plans import warehouse as wh
from crease.plans.warehouse import WAREHOUSE_TABLES_SQL, Warehouse


def state_codes(stadiums: DataFrame) -> DataFrame:
    """The venue-key code of every distinct state of the stadium records (NULL read as '')."""
    states = stadiums.select(F.coalesce(F.col("state"), F.lit("")).alias("state")).distinct()
    return states.withColumn("state_code", state_code(F.col("state")))


def venue_key_map(stadiums: DataFrame) -> DataFrame:
    """venue -> venue_id over the stadium-built venues; the greatest pos wins."""
    return wh.venue_lookup(wh.venues_with_position(stadiums)).select("venue", "venue_id")


def match_key_map(w: Warehouse) -> DataFrame:
    """match_number -> match_id over the matches dimension; the greatest key wins."""
    return wh.match_lookup(w.matches).select("match_number", "match_id")


def player_appearances(deliveries: DataFrame) -> DataFrame:
    """How often each name appears for each team as striker, non-striker or bowler."""
    return (
        wh.player_appearances(deliveries)
        .filter(F.col("player_name").isNotNull())
        .groupBy("player_name", "team", "side")
        .agg(F.count(F.lit(1)).alias("appearances"))
    )


def player_match_roles(w: Warehouse) -> DataFrame:
    """'Batsman', 'Bowler' or 'All-rounder' per (match_id, player) from who faced and who bowled."""
    batting = w.deliveries.select("match_id", F.col("striker").alias("player_name")).distinct().withColumn("_bat", F.lit(True))
    bowling = w.deliveries.select("match_id", F.col("bowler").alias("player_name")).distinct().withColumn("_bowl", F.lit(True))
    both = batting.join(bowling, ["match_id", "player_name"], "full_outer")
    role = (
        F.when(F.col("_bat") & F.col("_bowl"), "All-rounder")
        .when(F.col("_bat"), "Batsman")
        .otherwise("Bowler")
    )
    return both.select("match_id", "player_name", role.alias("role"))


def run_state_codes(spark: SparkSession, root: str) -> DataFrame:
    return state_codes(wh.RawTables.from_parquet(spark, root).stadiums)


def run_venue_key_map(spark: SparkSession, root: str) -> DataFrame:
    return venue_key_map(wh.RawTables.from_parquet(spark, root).stadiums)


def run_match_key_map(spark: SparkSession, root: str) -> DataFrame:
    return match_key_map(Warehouse.from_parquet(spark, root))


def run_player_appearances(spark: SparkSession, root: str) -> DataFrame:
    return player_appearances(wh.RawTables.from_parquet(spark, root).deliveries)


def run_batting_stats(spark: SparkSession, root: str) -> DataFrame:
    return wh.batting_stats(Warehouse.from_parquet(spark, root).deliveries)


def run_bowling_stats(spark: SparkSession, root: str) -> DataFrame:
    return wh.bowling_stats(Warehouse.from_parquet(spark, root).deliveries)


def run_player_match_roles(spark: SparkSession, root: str) -> DataFrame:
    return player_match_roles(Warehouse.from_parquet(spark, root))


# The same lookups in plain SQL (DuckDB dialect), for tests.

STATE_CODES_SQL = """
SELECT state, CASE WHEN length(initials) < 2 THEN substr(upper(state), 1, 2) ELSE initials END AS state_code
FROM (SELECT state, array_to_string(list_transform(list_filter(string_split_regex(upper(state), '\\s+'),
             lambda w: length(w) > 0), lambda w: substr(w, 1, 1)), '') AS initials
      FROM (SELECT DISTINCT coalesce(state, '') AS state FROM stadiums_raw))
"""

VENUE_KEY_MAP_SQL = WAREHOUSE_TABLES_SQL + "SELECT venue, venue_id FROM venue_ids"

MATCH_KEY_MAP_SQL = WAREHOUSE_TABLES_SQL + "SELECT match_number, match_id FROM match_ids"

PLAYER_APPEARANCES_SQL = WAREHOUSE_TABLES_SQL + """
SELECT player_name, team, side, count(*) AS appearances
FROM appearances WHERE player_name IS NOT NULL GROUP BY ALL
"""

BATTING_STATS_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM batting"

BOWLING_STATS_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM bowling"

PLAYER_MATCH_ROLES_SQL = WAREHOUSE_TABLES_SQL + """
, bat AS (SELECT DISTINCT match_id, striker AS player_name FROM deliveries),
bowl AS (SELECT DISTINCT match_id, bowler AS player_name FROM deliveries)
SELECT CASE WHEN b.present THEN b.match_id ELSE w.match_id END AS match_id,
       CASE WHEN b.present THEN b.player_name ELSE w.player_name END AS player_name,
       CASE WHEN b.present AND w.present THEN 'All-rounder' WHEN b.present THEN 'Batsman' ELSE 'Bowler' END AS role
FROM (SELECT *, true AS present FROM bat) b
FULL OUTER JOIN (SELECT *, true AS present FROM bowl) w
  ON b.match_id = w.match_id AND b.player_name = w.player_name
"""
