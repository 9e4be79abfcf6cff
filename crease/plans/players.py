"""Who a player is and was: dated teams, one name per player, and figures restated by late rows."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease import schemas
from crease.plans.quality import LATE_AFTER_HOURS, with_delay
from crease.plans.warehouse import WAREHOUSE_TABLES_SQL, RawTables, Warehouse, build_deliveries, figures_by_side, player_appearances
from crease.sources.raw import read_parquet_table
from crease.sources.scratch import new_run_folder

# Characters with the Unicode property White_Space, as a set in a pattern.
WHITE_SPACE = "\t\n\x0b\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


# --------------------------------------------------------------------------
# Dated teams
# --------------------------------------------------------------------------


def match_day(text: Column) -> Column:
    """The day that 'yyyy-MM-dd' or 'dd/MM/yyyy' text names; NULL for other text and impossible days."""
    iso = F.regexp_replace(text, "^([0-9]{2})/([0-9]{2})/([0-9]{4})$", "$3-$2-$1")
    return F.when(iso.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), iso.try_cast("date"))


def player_team_history(deliveries_raw: DataFrame) -> DataFrame:
    """Every spell of a player with a team: (player_name, team, first_day, last_day, is_current).

    A spell is a longest run of neighbouring days of play for one team; only an appearance for
    another team ends it. A player seen for two teams on one day has them in name order. Names
    are reduced to one row per player, day and team before any ordering, so a player's share of
    the windows grows with the days played, not with the balls.
    """
    dated = deliveries_raw.withColumn("day", match_day(F.col("start_date"))).filter(F.col("day").isNotNull())
    days = player_appearances(dated, keep=("day",)).filter(F.col("player_name").isNotNull()).select("player_name", "day", "team").distinct()
    in_order = Window.partitionBy("player_name").orderBy("day", F.col("team").asc_nulls_first())
    moved = (F.row_number().over(in_order) == 1) | ~F.col("team").eqNullSafe(F.lag("team").over(in_order))
    spells = days.withColumn("moved", moved.cast("int")).withColumn("spell", F.sum("moved").over(in_order))
    found = spells.groupBy("player_name", "spell").agg(
        F.first("team").alias("team"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    latest = F.max("spell").over(Window.partitionBy("player_name"))
    return found.withColumn("is_current", F.col("spell") == latest).select("player_name", "team", "first_day", "last_day", "is_current")


# --------------------------------------------------------------------------
# One name per player
# --------------------------------------------------------------------------


def player_name_master(deliveries_raw: DataFrame) -> DataFrame:
    """Every spelling of a name as sent, its master spelling and its own appearances.

    Spellings belong together if they are equal in lower case, Unicode normal form NFC and with
    each run of white space as one space (none at the ends). The master is the spelling that
    appears most often, the smallest of several. Accents and punctuation keep players apart.
    Spark has no function for normal forms, so distinct names, not deliveries, go through Python.
    """
    inner = re.compile(f"[{WHITE_SPACE}]+")

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folded = [inner.sub(" ", unicodedata.normalize("NFC", name.lower())).strip(" ") for name in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(folded, pa.string())], ["player_name", "appearances", "folded"])

    names = (
        player_appearances(deliveries_raw).filter(F.col("player_name").isNotNull())
        .groupBy("player_name").agg(F.count(F.lit(1)).alias("appearances"))
        .mapInArrow(fold, "player_name string, appearances bigint, folded string")
        .filter(F.col("folded") != "")
    )
    spellings = Window.partitionBy("folded").orderBy(F.desc("appearances"), "player_name")
    return names.select("player_name", F.first("player_name").over(spellings).alias("master_name"), "appearances")


# --------------------------------------------------------------------------
# Figures restated by late deliveries
# --------------------------------------------------------------------------


def restated_player_figures(
    deliveries_raw: DataFrame, match_ids: DataFrame, lookup_path: str | None = None, hours: int = LATE_AFTER_HOURS
) -> DataFrame:
    """Players' match figures that differ between a build without the late deliveries and one with them.

    Late deliveries are those that ``late_deliveries`` lists. Both builds are read off one pass:
    figures are summed apart for late and other rows, then the earlier build's are the other
    rows' and the later build's the total.
    """
    timed = with_delay(deliveries_raw, schemas.RAW_DELIVERIES_COLUMNS, lookup_path)
    tagged = timed.withColumn("late", F.col("delay_micros") > F.lit(hours * 3600 * 1_000_000))
    figures = figures_by_side(build_deliveries(tagged, match_ids, keep=("late",)), by=("late",))
    names = ("runs_scored", "runs_given", "wickets")
    sums = {}
    for name in names:
        sums[f"{name}_before"] = F.coalesce(F.sum(F.when(~F.col("late"), F.col(name))), F.lit(0)).cast("bigint")
        sums[f"{name}_after"] = F.coalesce(F.sum(name), F.lit(0)).cast("bigint")
    known = figures.filter(F.col("match_id").isNotNull() & F.col("player_name").isNotNull())
    both = known.groupBy("match_id", "player_name").agg(*[value.alias(name) for name, value in sums.items()])
    return both.filter(" OR ".join(f"{name}_before <> {name}_after" for name in names))


# --------------------------------------------------------------------------
# Runners over raw Parquet inputs under ``root``
# --------------------------------------------------------------------------


def run_player_team_history(spark: SparkSession, root: str) -> DataFrame:
    return player_team_history(read_parquet_table(spark, root, "deliveries_raw"))


def run_player_name_master(spark: SparkSession, root: str) -> DataFrame:
    return player_name_master(read_parquet_table(spark, root, "deliveries_raw"))


def run_restated_player_figures(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(RawTables.from_parquet(spark, root))
    return restated_player_figures(w.raw.deliveries, w.match_ids, new_run_folder(spark, "first-balls"))


# The same questions in plain SQL (DuckDB dialect), for tests.

_APPEARANCES_SQL = """
appearances AS (
  SELECT striker AS player_name, batting_team AS team, start_date FROM deliveries_raw
  UNION ALL SELECT non_striker, batting_team, start_date FROM deliveries_raw
  UNION ALL SELECT bowler, bowling_team, start_date FROM deliveries_raw)
"""

PLAYER_TEAM_HISTORY_SQL = f"""
WITH {_APPEARANCES_SQL},
days AS (
  SELECT DISTINCT player_name, team,
         CASE WHEN regexp_full_match(start_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE)
              WHEN regexp_full_match(start_date, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN CAST(try_strptime(start_date, '%d/%m/%Y') AS DATE) END AS day
  FROM appearances WHERE player_name IS NOT NULL),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY player_name ORDER BY day, team)
          - row_number() OVER (PARTITION BY player_name, team ORDER BY day) AS island
  FROM days WHERE day IS NOT NULL),
spells AS (
  SELECT player_name, team, min(day) AS first_day, max(day) AS last_day, max((day, team)) AS latest
  FROM placed GROUP BY player_name, team, island)
SELECT player_name, team, first_day, last_day,
       latest = max(latest) OVER (PARTITION BY player_name) AS is_current
FROM spells
"""

PLAYER_NAME_MASTER_SQL = f"""
WITH {_APPEARANCES_SQL},
names AS (
  SELECT player_name, count(*) AS appearances,
         trim(regexp_replace(nfc_normalize(lower(player_name)),
              '[\\x{{9}}-\\x{{D}}\\x{{20}}\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]+', ' ', 'g')) AS folded
  FROM appearances WHERE player_name IS NOT NULL GROUP BY player_name)
SELECT player_name, first_value(player_name) OVER (PARTITION BY folded ORDER BY appearances DESC, player_name) AS master_name, appearances
FROM names WHERE folded <> ''
"""

# Two builds over the warehouse SQL: one without the late rows, one with every row.
_FIGURES_SQL = """
SELECT match_id, player_name, sum(runs_scored) AS runs_scored, sum(runs_given) AS runs_given, sum(wickets) AS wickets
FROM figures WHERE match_id IS NOT NULL AND player_name IS NOT NULL GROUP BY match_id, player_name"""
_ON_TIME = """(SELECT * FROM (SELECT *, min(recorded_at) OVER (PARTITION BY match_id) AS first_at FROM deliveries_raw)
   WHERE match_id IS NULL OR recorded_at <= first_at + INTERVAL 12 HOUR)"""
RESTATED_PLAYER_FIGURES_SQL = f"""
WITH early AS ({WAREHOUSE_TABLES_SQL.replace("FROM deliveries_raw", f"FROM {_ON_TIME}")} {_FIGURES_SQL}),
whole AS ({WAREHOUSE_TABLES_SQL} {_FIGURES_SQL}),
both_builds AS (
  SELECT coalesce(w.match_id, e.match_id) AS match_id, coalesce(w.player_name, e.player_name) AS player_name,
         CAST(coalesce(e.runs_scored, 0) AS BIGINT) AS runs_scored_before, CAST(coalesce(w.runs_scored, 0) AS BIGINT) AS runs_scored_after,
         CAST(coalesce(e.runs_given, 0) AS BIGINT) AS runs_given_before, CAST(coalesce(w.runs_given, 0) AS BIGINT) AS runs_given_after,
         CAST(coalesce(e.wickets, 0) AS BIGINT) AS wickets_before, CAST(coalesce(w.wickets, 0) AS BIGINT) AS wickets_after
  FROM whole w FULL OUTER JOIN early e ON w.match_id = e.match_id AND w.player_name = e.player_name)
SELECT * FROM both_builds
WHERE runs_scored_before <> runs_scored_after OR runs_given_before <> runs_given_after OR wickets_before <> wickets_after
"""
