"""Data-quality checks on the raw inputs and the built warehouse.

The checks read the raw tables exactly as delivered (no cleaning), except
where they test the warehouse itself (row counts, the column-count rule,
run conservation). Whole-row comparisons treat NULL as equal to NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from crease.functions.keys import state_code
from crease.operators.joins import DEFAULT_BROADCAST_ROWS, materialized_lookup
from crease.operators.rows import distinct_rows, repeated_rows
from crease.plans import warehouse as wh
from crease.plans.warehouse import WAREHOUSE_TABLES_SQL, RawTables, Warehouse
from crease.sources.raw import read_parquet_table
from crease.sources.scratch import new_run_folder

COLUMN_COUNT_RULE = "ColumnCount > 0"
LATE_AFTER_HOURS = 12
_PADDING = r"^[ \t\r\n]|[ \t\r\n]$"


def duplicate_match_numbers(matches_raw: DataFrame) -> DataFrame:
    """Match numbers held by two or more header rows, with how many distinct versions."""
    numbered = matches_raw.filter(F.col("match_number").isNotNull())
    versions = numbered.groupBy(*numbered.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_number = versions.groupBy("match_number").agg(
        F.sum("_copies").cast("bigint").alias("header_rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_number.filter(F.col("header_rows") >= 2)


def namesake_players(deliveries_raw: DataFrame) -> DataFrame:
    """Names appearing for two or more teams (the players dimension merges them)."""
    pairs = (
        wh.player_appearances(deliveries_raw)
        .filter(F.col("player_name").isNotNull() & F.col("team").isNotNull())
        .select("player_name", "team")
        .distinct()
    )
    teams = pairs.groupBy("player_name").agg(F.sort_array(F.collect_list("team")).alias("teams"))
    return teams.withColumn("team_count", F.size("teams").cast("int")).filter(F.col("team_count") >= 2)


def duplicate_delivery_rows(deliveries_raw: DataFrame) -> DataFrame:
    """Delivery rows sent more than once, identical in every column, with their copies."""
    return repeated_rows(deliveries_raw, "copies")


def dedupe_deliveries(deliveries_raw: DataFrame) -> DataFrame:
    """One copy of every distinct raw delivery row."""
    return distinct_rows(deliveries_raw)


def with_delay(deliveries_raw: DataFrame, columns: list[str], lookup_path: str | None = None) -> DataFrame:
    """The named columns of deliveries with a match, with first_recorded_at and delay_micros.

    The first-ball time is one row per match; it is joined back to the rows
    instead of a window over each match, so a huge match never lands in one
    task. With ``lookup_path`` the per-match table is stored and broadcast
    when proven small.
    """
    keyed = deliveries_raw.filter(F.col("match_id").isNotNull())
    first = keyed.groupBy("match_id").agg(F.min("recorded_at").alias("first_recorded_at"))
    if lookup_path is not None:
        first = materialized_lookup(first, lookup_path)
    delay = F.unix_micros("recorded_at") - F.unix_micros("first_recorded_at")
    return keyed.select(*columns).join(first, "match_id").withColumn("delay_micros", delay)


def late_deliveries(deliveries_raw: DataFrame, lookup_path: str | None = None, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Deliveries recorded more than ``hours`` after their match's first recorded ball."""
    joined = with_delay(deliveries_raw, ["match_id", "innings", "ball", "recorded_at"], lookup_path)
    late = joined.filter(F.col("delay_micros") > F.lit(hours * 3600 * 1_000_000))
    return late.select(
        "match_id", "innings", "ball", "recorded_at", "first_recorded_at",
        F.floor(F.col("delay_micros") / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def _group_stage_results(matches_raw: DataFrame) -> DataFrame:
    group = matches_raw.filter((F.col("match_type") == "Group") & F.col("match_number").isNotNull())
    sides = group.select(F.explode(F.array("team1", "team2")).alias("team"), "match_number", "winner")
    winner = F.col("winner")
    per_match = sides.groupBy("team", "match_number").agg(
        F.max((winner == F.col("team")).cast("int")).alias("_won"),
        F.max((winner.isNotNull() & (winner != F.col("team"))).cast("int")).alias("_lost"),
    )
    return per_match.groupBy("team").agg(
        F.count(F.lit(1)).alias("computed_matches"),
        F.coalesce(F.sum("_won"), F.lit(0)).cast("bigint").alias("computed_won"),
        F.coalesce(F.sum("_lost"), F.lit(0)).cast("bigint").alias("computed_lost"),
    )


def standings_reconciliation(standings_raw: DataFrame, matches_raw: DataFrame) -> DataFrame:
    """Reported points-table records beside those recomputed from group-stage headers."""
    reported = standings_raw.distinct().select(
        "team",
        F.col("matches").cast("bigint").alias("reported_matches"),
        F.col("won").cast("bigint").alias("reported_won"),
        F.col("lost").cast("bigint").alias("reported_lost"),
    )
    computed = _group_stage_results(matches_raw)
    both = reported.join(computed, "team", "full_outer")
    filled = both.withColumns(
        {c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in ("computed_matches", "computed_won", "computed_lost")}
    )
    agree = F.coalesce(
        (F.col("reported_matches") == F.col("computed_matches"))
        & (F.col("reported_won") == F.col("computed_won"))
        & (F.col("reported_lost") == F.col("computed_lost")),
        F.lit(False),
    )
    return filled.select(
        "team", "reported_matches", "computed_matches", "reported_won", "computed_won",
        "reported_lost", "computed_lost", agree.alias("agree"),
    )


def run_totals_check(w: Warehouse) -> DataFrame:
    """One row: raw and clean delivery counts and the three run totals, with both laws."""
    parts = [
        w.raw.deliveries.agg(F.count(F.lit(1)).alias("raw_rows")),
        w.deliveries.agg(
            F.count(F.lit(1)).alias("clean_rows"),
            F.coalesce(F.sum("runs_off_bat"), F.lit(0)).cast("bigint").alias("runs_off_bat_total"),
        ),
        w.player_stats.agg(
            F.coalesce(F.sum("runs_scored"), F.lit(0)).cast("bigint").alias("runs_scored_total"),
            F.coalesce(F.sum("runs_given"), F.lit(0)).cast("bigint").alias("runs_given_total"),
        ),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    names = ["raw_rows", "clean_rows", "runs_off_bat_total", "runs_scored_total", "runs_given_total"]
    one = stacked.agg(*[F.max(c).alias(c) for c in names])
    return one.withColumns(
        {
            "rows_equal": F.col("raw_rows") == F.col("clean_rows"),
            "runs_equal": (F.col("runs_off_bat_total") == F.col("runs_scored_total"))
            & (F.col("runs_off_bat_total") == F.col("runs_given_total")),
        }
    )


def venue_code_collisions(stadiums_raw: DataFrame) -> DataFrame:
    """State codes produced by two or more distinct states, which then share one sequence."""
    coded = stadiums_raw.select(F.coalesce(F.col("state"), F.lit("")).alias("state")).withColumn(
        "state_code", state_code(F.col("state"))
    )
    per_state = coded.groupBy("state_code", "state").agg(F.count(F.lit(1)).alias("_n"))
    per_code = per_state.groupBy("state_code").agg(
        F.sort_array(F.collect_list("state")).alias("states"), F.sum("_n").cast("bigint").alias("venues")
    )
    return per_code.filter(F.size("states") >= 2)


def _profile_table(name: str, df: DataFrame) -> DataFrame | None:
    text_columns = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not text_columns:
        return None
    aggregates = [F.count(F.lit(1)).alias("_rows")]
    for c in text_columns:
        col = F.col(f"`{c}`")
        aggregates += [
            F.count_if(col.isNull()).alias(f"{c}__null"),
            F.count_if(col == "").alias(f"{c}__empty"),
            F.count_if((col != "") & col.rlike(_PADDING)).alias(f"{c}__padded"),
        ]
    one = df.agg(*aggregates)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"`{c}__null`").alias("null_values"),
                F.col(f"`{c}__empty`").alias("empty_values"),
                F.col(f"`{c}__padded`").alias("padded_values"),
            )
            for c in text_columns
        ]
    )
    return one.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"), F.inline(rows)).select(
        "table_name", "column_name", "row_count", "null_values", "empty_values", "padded_values"
    )


def blank_value_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL, empty and whitespace-padded cells of every text column, one scan per table."""
    profiles = [p for p in (_profile_table(n, df) for n, df in tables.items()) if p is not None]
    return reduce(DataFrame.unionByName, profiles)


def _result_rules() -> list:
    return [
        ("same_sides", F.col("team1") == F.col("team2")),
        ("winner_not_a_side", F.col("winner").isNotNull() & (F.col("winner") != F.col("team1")) & (F.col("winner") != F.col("team2"))),
        ("toss_not_a_side", F.col("toss_winner").isNotNull() & (F.col("toss_winner") != F.col("team1")) & (F.col("toss_winner") != F.col("team2"))),
        ("both_margins", F.col("winner_runs").isNotNull() & F.col("winner_wickets").isNotNull()),
        ("winner_without_margin", F.col("winner").isNotNull() & F.col("winner_runs").isNull() & F.col("winner_wickets").isNull()),
        ("margin_without_winner", F.col("winner").isNull() & (F.col("winner_runs").isNotNull() | F.col("winner_wickets").isNotNull())),
    ]


def match_result_consistency(matches_raw: DataFrame) -> DataFrame:
    """Header rows whose result fields contradict each other, counted rule by rule (six rows)."""
    rules = _result_rules()
    one = matches_raw.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(rule) for rule, cond in rules])
    rows = F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("violating_rows")) for rule, _ in rules])
    return one.select(F.inline(rows))


def orphan_deliveries(deliveries_raw: DataFrame, matches_raw: DataFrame) -> DataFrame:
    """Match numbers named by deliveries but carried by no header, with their delivery rows."""
    per_number = (
        deliveries_raw.filter(F.col("match_id").isNotNull())
        .groupBy(F.col("match_id").alias("match_number"))
        .agg(F.count(F.lit(1)).alias("delivery_rows"))
    )
    known = matches_raw.select("match_number").filter(F.col("match_number").isNotNull()).distinct()
    return per_number.join(known, "match_number", "left_anti")


def unknown_venue_matches(matches_raw: DataFrame, stadiums_raw: DataFrame | None) -> DataFrame:
    """Match-header venues that no stadium record carries (NULL included), with their rows."""
    per_venue = matches_raw.groupBy("venue").agg(F.count(F.lit(1)).alias("match_rows"))
    if stadiums_raw is None:
        return per_venue
    known = stadiums_raw.select("venue").filter(F.col("venue").isNotNull()).distinct()
    return per_venue.join(known, per_venue["venue"] == known["venue"], "left_anti")


def unranked_team1_matches(matches_raw: DataFrame, standings_raw: DataFrame) -> DataFrame:
    """First-named teams with no ranked standings row, whose match keys use ranking 0."""
    per_team = matches_raw.groupBy("team1").agg(F.count(F.lit(1)).alias("match_rows"))
    ranked = standings_raw.filter(F.col("ranking").isNotNull() & F.col("team").isNotNull()).select(F.col("team").alias("team1")).distinct()
    return per_team.join(ranked, "team1", "left_anti")


def quarantine_bad_deliveries(deliveries_raw: DataFrame, matches_raw: DataFrame, lookup_path: str | None = None) -> DataFrame:
    """Raw delivery rows that cannot be tied to a known match or player, with the first rule broken."""
    known = (
        matches_raw.filter(F.col("match_number").isNotNull())
        .select(F.col("match_number").alias("_known"))
        .distinct()
    )
    if lookup_path is not None:
        if matches_raw.count() <= DEFAULT_BROADCAST_ROWS:
            known = F.broadcast(known)
        else:
            known = materialized_lookup(known, lookup_path)
    flagged = deliveries_raw.join(known, deliveries_raw["match_id"] == known["_known"], "left")
    reason = (
        F.when(F.col("match_id").isNull(), "null_match")
        .when(F.col("_known").isNull(), "unknown_match")
        .when(F.col("striker").isNull() | F.col("bowler").isNull(), "null_player")
    )
    return flagged.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(*deliveries_raw.columns, "reason")


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table, repeated rows counted each time."""
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def quality_report(tables: dict[str, DataFrame], counts: DataFrame | None = None) -> DataFrame:
    """The column-count rule per table, with the table's row count; a failure is reported, never raised."""
    counts = counts if counts is not None else table_row_counts(tables)
    spark = next(iter(tables.values())).sparkSession
    observed = spark.createDataFrame(
        [(name, COLUMN_COUNT_RULE, len(df.columns)) for name, df in tables.items()],
        "table_name string, rule string, observed int",
    )
    return observed.join(counts, "table_name").select(
        "table_name", "rule", "observed", (F.col("observed") > 0).alias("passed"), "row_count"
    )


# Runners over raw Parquet inputs under ``root``.


def run_duplicate_match_numbers(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_match_numbers(read_parquet_table(spark, root, "matches_raw"))


def run_namesake_players(spark: SparkSession, root: str) -> DataFrame:
    return namesake_players(read_parquet_table(spark, root, "deliveries_raw"))


def run_duplicate_delivery_rows(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_delivery_rows(read_parquet_table(spark, root, "deliveries_raw"))


def run_dedupe_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_deliveries(read_parquet_table(spark, root, "deliveries_raw"))


def run_late_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return late_deliveries(read_parquet_table(spark, root, "deliveries_raw"), new_run_folder(spark, "first-balls"))


def run_standings_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return standings_reconciliation(read_parquet_table(spark, root, "standings_raw"), read_parquet_table(spark, root, "matches_raw"))


def run_run_totals_check(spark: SparkSession, root: str) -> DataFrame:
    return run_totals_check(Warehouse.from_parquet(spark, root))


def run_venue_code_collisions(spark: SparkSession, root: str) -> DataFrame:
    return venue_code_collisions(read_parquet_table(spark, root, "stadiums_raw"))


def run_blank_value_profile(spark: SparkSession, root: str) -> DataFrame:
    names = ["deliveries_raw", "matches_raw", "standings_raw", "stadiums_raw", "landing_objects"]
    return blank_value_profile({name: read_parquet_table(spark, root, name) for name in names})


def run_match_result_consistency(spark: SparkSession, root: str) -> DataFrame:
    return match_result_consistency(read_parquet_table(spark, root, "matches_raw"))


def run_orphan_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return orphan_deliveries(read_parquet_table(spark, root, "deliveries_raw"), read_parquet_table(spark, root, "matches_raw"))


def run_unknown_venue_matches(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.from_parquet(spark, root)
    return unknown_venue_matches(raw.matches, raw.stadiums)


def run_unranked_team1_matches(spark: SparkSession, root: str) -> DataFrame:
    return unranked_team1_matches(read_parquet_table(spark, root, "matches_raw"), read_parquet_table(spark, root, "standings_raw"))


def write_quarantine(deliveries_raw: DataFrame, matches_raw: DataFrame, path: str, lookup_path: str | None = None) -> DataFrame:
    """Write the quarantined raw rows to their own Parquet table at ``path`` and return it.

    They are kept apart from the cleaned deliveries, with every raw column
    unchanged plus the reason, so they can be repaired and replayed.
    """
    quarantine_bad_deliveries(deliveries_raw, matches_raw, lookup_path).write.mode("overwrite").parquet(path)
    return deliveries_raw.sparkSession.read.parquet(path)


def run_quarantine_bad_deliveries(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_folder(spark, "quarantine")
    return write_quarantine(
        read_parquet_table(spark, root, "deliveries_raw"),
        read_parquet_table(spark, root, "matches_raw"),
        f"{run}/quarantine",
        f"{run}/known-matches",
    )


def run_table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    return table_row_counts(Warehouse.from_parquet(spark, root).tables())


def run_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality_report(Warehouse.from_parquet(spark, root).tables())


# The same checks in plain SQL (DuckDB dialect), for tests.

_MATCH_COLUMNS = (
    "season, team1, team2, date, match_number, venue, city, toss_winner, toss_decision, player_of_match, "
    "umpire1, umpire2, reserve_umpire, match_referee, winner, winner_runs, winner_wickets, match_type"
)

DUPLICATE_MATCH_NUMBERS_SQL = f"""
SELECT match_number, CAST(sum(n) AS BIGINT) AS header_rows, count(*) AS versions
FROM (SELECT {_MATCH_COLUMNS}, count(*) AS n FROM matches_raw WHERE match_number IS NOT NULL GROUP BY ALL)
GROUP BY match_number HAVING sum(n) >= 2
"""

NAMESAKE_PLAYERS_SQL = WAREHOUSE_TABLES_SQL + """
SELECT player_name, list_sort(list(DISTINCT team)) AS teams, CAST(count(DISTINCT team) AS INTEGER) AS team_count
FROM appearances WHERE player_name IS NOT NULL AND team IS NOT NULL
GROUP BY player_name HAVING count(DISTINCT team) >= 2
"""

_DELIVERY_COLUMNS = (
    "match_id, season, start_date, venue, innings, ball, batting_team, bowling_team, striker, non_striker, bowler, "
    "runs_off_bat, extras, wides, legbyes, byes, noballs, wicket_type, player_dismissed, recorded_at"
)

DUPLICATE_DELIVERY_ROWS_SQL = f"""
SELECT {_DELIVERY_COLUMNS}, count(*) AS copies FROM deliveries_raw GROUP BY ALL HAVING count(*) > 1
"""

DEDUPE_DELIVERIES_SQL = f"SELECT DISTINCT {_DELIVERY_COLUMNS} FROM deliveries_raw"

LATE_DELIVERIES_SQL = """
SELECT d.match_id, d.innings, d.ball, d.recorded_at, f.first_recorded_at,
       CAST(floor((epoch_us(d.recorded_at) - epoch_us(f.first_recorded_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM deliveries_raw d
JOIN (SELECT match_id, min(recorded_at) AS first_recorded_at FROM deliveries_raw WHERE match_id IS NOT NULL GROUP BY match_id) f
  ON d.match_id = f.match_id
WHERE epoch_us(d.recorded_at) - epoch_us(f.first_recorded_at) > CAST(12 AS BIGINT) * 3600 * 1000000
"""

STANDINGS_RECONCILIATION_SQL = """
WITH sides AS (
  SELECT team1 AS team, match_number, winner FROM matches_raw WHERE match_type = 'Group' AND match_number IS NOT NULL
  UNION ALL SELECT team2, match_number, winner FROM matches_raw WHERE match_type = 'Group' AND match_number IS NOT NULL),
computed AS (
  SELECT team, count(DISTINCT match_number) AS computed_matches,
         count(DISTINCT CASE WHEN winner = team THEN match_number END) AS computed_won,
         count(DISTINCT CASE WHEN winner IS NOT NULL AND winner <> team THEN match_number END) AS computed_lost
  FROM sides GROUP BY team),
reported AS (SELECT DISTINCT * FROM standings_raw)
SELECT coalesce(r.team, c.team) AS team, r.matches AS reported_matches, coalesce(c.computed_matches, 0) AS computed_matches,
       r.won AS reported_won, coalesce(c.computed_won, 0) AS computed_won,
       r.lost AS reported_lost, coalesce(c.computed_lost, 0) AS computed_lost,
       coalesce(r.matches = coalesce(c.computed_matches, 0) AND r.won = coalesce(c.computed_won, 0)
                AND r.lost = coalesce(c.computed_lost, 0), false) AS agree
FROM reported r FULL OUTER JOIN computed c ON r.team = c.team
"""

RUN_TOTALS_CHECK_SQL = WAREHOUSE_TABLES_SQL + """
SELECT raw_rows, clean_rows, runs_off_bat_total, runs_scored_total, runs_given_total,
       raw_rows = clean_rows AS rows_equal,
       runs_off_bat_total = runs_scored_total AND runs_off_bat_total = runs_given_total AS runs_equal
FROM (SELECT (SELECT count(*) FROM deliveries_raw) AS raw_rows,
             (SELECT count(*) FROM deliveries) AS clean_rows,
             (SELECT CAST(coalesce(sum(runs_off_bat), 0) AS BIGINT) FROM deliveries) AS runs_off_bat_total,
             (SELECT CAST(coalesce(sum(runs_scored), 0) AS BIGINT) FROM player_stats) AS runs_scored_total,
             (SELECT CAST(coalesce(sum(runs_given), 0) AS BIGINT) FROM player_stats) AS runs_given_total)
"""

VENUE_CODE_COLLISIONS_SQL = """
WITH coded AS (
  SELECT state, CASE WHEN length(initials) < 2 THEN substr(upper(state), 1, 2) ELSE initials END AS state_code
  FROM (SELECT state, array_to_string(list_transform(list_filter(string_split_regex(upper(state), '\\s+'),
               lambda w: length(w) > 0), lambda w: substr(w, 1, 1)), '') AS initials
        FROM (SELECT coalesce(state, '') AS state FROM stadiums_raw)))
SELECT state_code, list_sort(list(DISTINCT state)) AS states, count(*) AS venues
FROM coded GROUP BY state_code HAVING count(DISTINCT state) >= 2
"""

MATCH_RESULT_CONSISTENCY_SQL = """
SELECT rule, violating_rows FROM (
  SELECT count(*) FILTER (WHERE team1 = team2) AS same_sides,
         count(*) FILTER (WHERE winner IS NOT NULL AND winner <> team1 AND winner <> team2) AS winner_not_a_side,
         count(*) FILTER (WHERE toss_winner IS NOT NULL AND toss_winner <> team1 AND toss_winner <> team2) AS toss_not_a_side,
         count(*) FILTER (WHERE winner_runs IS NOT NULL AND winner_wickets IS NOT NULL) AS both_margins,
         count(*) FILTER (WHERE winner IS NOT NULL AND winner_runs IS NULL AND winner_wickets IS NULL) AS winner_without_margin,
         count(*) FILTER (WHERE winner IS NULL AND (winner_runs IS NOT NULL OR winner_wickets IS NOT NULL)) AS margin_without_winner
  FROM matches_raw)
UNPIVOT (violating_rows FOR rule IN (same_sides, winner_not_a_side, toss_not_a_side, both_margins,
                                     winner_without_margin, margin_without_winner))
"""

ORPHAN_DELIVERIES_SQL = """
SELECT match_id AS match_number, count(*) AS delivery_rows FROM deliveries_raw
WHERE match_id IS NOT NULL AND match_id NOT IN (SELECT match_number FROM matches_raw WHERE match_number IS NOT NULL)
GROUP BY match_id
"""

UNKNOWN_VENUE_MATCHES_SQL = """
SELECT venue, count(*) AS match_rows FROM matches_raw m
WHERE NOT EXISTS (SELECT 1 FROM stadiums_raw s WHERE s.venue = m.venue)
GROUP BY venue
"""

UNRANKED_TEAM1_MATCHES_SQL = """
SELECT team1, count(*) AS match_rows FROM matches_raw m
WHERE NOT EXISTS (SELECT 1 FROM standings_raw s WHERE s.team = m.team1 AND s.ranking IS NOT NULL)
GROUP BY team1
"""

QUARANTINE_BAD_DELIVERIES_SQL = f"""
SELECT {_DELIVERY_COLUMNS},
       CASE WHEN match_id IS NULL THEN 'null_match'
            WHEN NOT EXISTS (SELECT 1 FROM matches_raw m WHERE m.match_number = d.match_id) THEN 'unknown_match'
            WHEN striker IS NULL OR bowler IS NULL THEN 'null_player' END AS reason
FROM deliveries_raw d
WHERE match_id IS NULL OR NOT EXISTS (SELECT 1 FROM matches_raw m WHERE m.match_number = d.match_id)
   OR striker IS NULL OR bowler IS NULL
"""

TABLE_ROW_COUNTS_SQL = WAREHOUSE_TABLES_SQL + """
SELECT 'venues' AS table_name, count(*) AS row_count FROM venues
UNION ALL SELECT 'points_table', count(*) FROM points_table
UNION ALL SELECT 'matches', count(*) FROM matches
UNION ALL SELECT 'deliveries', count(*) FROM deliveries
UNION ALL SELECT 'players', count(*) FROM players
"""

QUALITY_REPORT_SQL = WAREHOUSE_TABLES_SQL + """
SELECT table_name, 'ColumnCount > 0' AS rule, observed, observed > 0 AS passed, row_count FROM (
  SELECT 'venues' AS table_name, CAST(5 AS INTEGER) AS observed, count(*) AS row_count FROM venues
  UNION ALL SELECT 'points_table', 13, count(*) FROM points_table
  UNION ALL SELECT 'matches', 18, count(*) FROM matches
  UNION ALL SELECT 'deliveries', 16, count(*) FROM deliveries
  UNION ALL SELECT 'players', 3, count(*) FROM players)
"""

# Text columns of the five raw inputs, as the landing zone delivers them.
RAW_TEXT_COLUMNS = {
    "deliveries_raw": ["season", "start_date", "venue", "batting_team", "bowling_team", "striker", "non_striker",
                       "bowler", "wicket_type", "player_dismissed"],
    "matches_raw": ["season", "team1", "team2", "date", "venue", "city", "toss_winner", "toss_decision",
                    "player_of_match", "umpire1", "umpire2", "reserve_umpire", "match_referee", "winner", "match_type"],
    "standings_raw": ["team", "runs_for", "runs_against"],
    "stadiums_raw": ["venue", "city", "state", "country"],
    "landing_objects": ["object_key", "prefix", "storage_class"],
}

BLANK_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {column} IS NULL) AS null_values, count(*) FILTER (WHERE {column} = '') AS empty_values, "
    f"count(*) FILTER (WHERE {column} <> '' AND regexp_matches({column}, '^[ \\t\\r\\n]|[ \\t\\r\\n]$')) AS padded_values "
    f"FROM {table}"
    for table, columns in RAW_TEXT_COLUMNS.items()
    for column in columns
)

WAREHOUSE_ROW_COUNTS_SQL = TABLE_ROW_COUNTS_SQL + "UNION ALL SELECT 'player_stats', count(*) FROM player_stats\n"
