"""Innings, team, venue and official reports over the warehouse tables.

Counts "of distinct matches" are computed in two aggregation steps: first
one row per (key, match) with flags, then sums per key. Both steps combine
map-side, which keeps a hot team from landing in one task and avoids the
row-multiplying expansion of several DISTINCT aggregates in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.keys import dense_ids
from crease.operators.rows import distinct_rows
from crease.plans.warehouse import NON_WICKET_TYPES, WAREHOUSE_TABLES_SQL, Warehouse, build_deliveries

#: Overs of an innings that isn't cut short, and the wickets that end it.
FULL_OVERS, ALL_OUT = 50, 10


def _is_wicket():
    """The batting side lost a wicket on this delivery (retired hurt does not count)."""
    return ~F.col("wicket_type").isin(*NON_WICKET_TYPES)


def _runs():
    """Runs conceded on the delivery: off the bat plus extras."""
    return F.col("runs_off_bat") + F.col("extras")


def innings_totals(w: Warehouse) -> DataFrame:
    """Total, wickets and deliveries of every innings of every match."""
    return w.deliveries.filter(F.col("match_id").isNotNull()).groupBy("match_id", "innings").agg(
        F.min("batting_team").alias("batting_team"),
        F.sum(_runs()).cast("bigint").alias("runs"),
        F.count_if(_is_wicket()).alias("wickets"),
        F.count(F.lit(1)).alias("balls"),
    )


def _over(ball: str = "ball"):
    return F.floor(F.col(ball)).cast("int")


def over_by_over_runs(w: Warehouse) -> DataFrame:
    """Runs, wickets and deliveries in each over (counted from 0) of each innings."""
    d = w.deliveries.filter(F.col("match_id").isNotNull() & F.col("ball").isNotNull())
    return d.groupBy("match_id", "innings", _over().alias("over")).agg(
        F.sum(_runs()).cast("bigint").alias("runs"),
        F.count_if(_is_wicket()).alias("wickets"),
        F.count(F.lit(1)).alias("balls"),
    )


def phase_scoring(w: Warehouse, powerplay_last: int = 9, middle_last: int = 39) -> DataFrame:
    """Scoring rate of each batting side in the powerplay, middle and death overs."""
    over = _over()
    phase = F.when(over <= powerplay_last, "powerplay").when(over <= middle_last, "middle").otherwise("death")
    d = w.deliveries.filter(F.col("ball").isNotNull())
    totals = d.groupBy("batting_team", phase.alias("phase")).agg(
        F.sum(_runs()).cast("bigint").alias("runs"), F.count(F.lit(1)).alias("balls")
    )
    return totals.withColumn("run_rate", F.col("runs") * 6 / F.col("balls"))


def _side_rows(matches: DataFrame) -> DataFrame:
    """(team, match_id, winner) for both sides of every keyed match row."""
    keyed = matches.filter(F.col("match_id").isNotNull())
    return keyed.select(
        F.explode(F.array("team1", "team2")).alias("team"), "match_id", "winner", "match_type"
    )


def _results_per_team(sides: DataFrame) -> DataFrame:
    winner = F.col("winner")
    per_match = sides.groupBy("team", "match_id").agg(
        F.max((winner == F.col("team")).cast("int")).alias("_won"),
        F.max((winner.isNotNull() & (winner != F.col("team"))).cast("int")).alias("_lost"),
        F.max(winner.isNull().cast("int")).alias("_nr"),
    )
    return per_match.groupBy("team").agg(
        F.count(F.lit(1)).alias("played"),
        F.coalesce(F.sum("_won"), F.lit(0)).cast("bigint").alias("won"),
        F.coalesce(F.sum("_lost"), F.lit(0)).cast("bigint").alias("lost"),
        F.coalesce(F.sum("_nr"), F.lit(0)).cast("bigint").alias("no_result"),
    )


def team_results(w: Warehouse) -> DataFrame:
    """Played, won, lost and no-result matches of every team, counting each match once."""
    return _results_per_team(_side_rows(w.matches))


def head_to_head(w: Warehouse) -> DataFrame:
    """Matches, wins of each side and no results per unordered pair of teams."""
    keyed = w.matches.filter(F.col("match_id").isNotNull())
    pairs = keyed.select(
        F.least("team1", "team2").alias("team_a"), F.greatest("team1", "team2").alias("team_b"), "match_id", "winner"
    )
    winner = F.col("winner")
    per_match = pairs.groupBy("team_a", "team_b", "match_id").agg(
        F.max((winner == F.col("team_a")).cast("int")).alias("_a"),
        F.max((winner == F.col("team_b")).cast("int")).alias("_b"),
        F.max(winner.isNull().cast("int")).alias("_nr"),
    )
    return per_match.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("wins_a"),
        F.coalesce(F.sum("_b"), F.lit(0)).cast("bigint").alias("wins_b"),
        F.coalesce(F.sum("_nr"), F.lit(0)).cast("bigint").alias("no_result"),
    )


def toss_impact(w: Warehouse) -> DataFrame:
    """How often the toss winner won, by the choice to bat or field."""
    decided = (
        w.matches.filter(F.col("match_id").isNotNull() & F.col("toss_decision").isNotNull() & F.col("winner").isNotNull())
        .select("match_id", "toss_decision", "toss_winner", "winner")
        .distinct()
    )
    counts = decided.groupBy("toss_decision").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("winner") == F.col("toss_winner")).alias("toss_winner_won"),
    )
    return counts.withColumn("win_share", F.col("toss_winner_won") / F.col("matches"))


def venue_scoring(w: Warehouse) -> DataFrame:
    """Average first-innings total per venue key, over matches with a known header."""
    first = innings_totals(w).filter(F.col("innings") == 1).select("match_id", "runs")
    venues = w.matches.filter(F.col("match_id").isNotNull()).select("match_id", "venue_id").distinct()
    paired = first.join(venues, "match_id")
    return paired.groupBy("venue_id").agg(
        F.count_distinct("match_id").alias("matches"), F.avg("runs").alias("avg_first_innings")
    )


def standings_from_results(w: Warehouse) -> DataFrame:
    """Group-stage points table recomputed from match results, with its own ranking.

    Points are two per win and one per no result; ranking orders by points,
    then wins, then team name, numbered without a single-task sort.
    """
    group = w.matches.filter(F.col("match_type") == "Group")
    table = _results_per_team(_side_rows(group)).select(
        "team",
        F.col("played").alias("matches"),
        "won",
        "lost",
        F.col("no_result").alias("no_results"),
        (2 * F.col("won") + F.col("no_result")).alias("points"),
    )
    ranked = dense_ids(table, [F.col("points").desc(), F.col("won").desc(), F.col("team").asc()], "ranking")
    return ranked.select("ranking", "team", "matches", "won", "lost", "no_results", "points")


def net_run_rate(w: Warehouse, full_overs: int = FULL_OVERS) -> DataFrame:
    """Each team's net run rate recomputed from ball-by-ball data, beside the reported one.

    The rate is runs per over scored minus runs per over conceded, extras included, to three
    decimals. Only group matches with a winner count, as in the points table, and resent rows
    count once. An innings is charged its legal deliveries (no wide and no no-ball), six to an
    over, but all of its full_overs if the side was all out. The reported figure is the largest
    among the team's distinct standings rows.
    """
    legal = (F.col("wides") == 0) & (F.col("noballs") == 0)
    balls = build_deliveries(distinct_rows(w.raw.deliveries), w.match_ids).filter(F.col("match_id").isNotNull())
    innings = balls.groupBy("match_id", "innings", "batting_team", "bowling_team").agg(
        F.sum(_runs()).alias("runs"), F.count_if(legal).alias("legal"), F.count_if(_is_wicket()).alias("wickets")
    )
    counted = w.matches.filter((F.col("match_type") == "Group") & F.col("winner").isNotNull()).select("match_id")
    innings = innings.join(counted, "match_id", "left_semi")
    charged = F.when(F.col("wickets") >= ALL_OUT, F.greatest("legal", F.lit(6 * full_overs))).otherwise(F.col("legal"))
    none = F.lit(0).cast("bigint")
    sides = innings.withColumn("charged", charged).select(
        F.inline(
            F.array(
                F.struct(F.col("batting_team").alias("team"), F.col("runs").alias("rf"), F.col("charged").alias("bf"), none.alias("ra"), none.alias("bb")),
                F.struct(F.col("bowling_team").alias("team"), none.alias("rf"), none.alias("bf"), F.col("runs").alias("ra"), F.col("charged").alias("bb")),
            )
        )
    ).filter(F.col("team").isNotNull())
    totals = sides.groupBy("team").agg(
        F.sum("rf").cast("bigint").alias("runs_for"),
        F.sum("bf").cast("bigint").alias("balls_for"),
        F.sum("ra").cast("bigint").alias("runs_against"),
        F.sum("bb").cast("bigint").alias("balls_against"),
    )
    rate_for = F.when(F.col("balls_for") > 0, 6 * F.col("runs_for") / F.col("balls_for")).otherwise(0.0)
    rate_against = F.when(F.col("balls_against") > 0, 6 * F.col("runs_against") / F.col("balls_against")).otherwise(0.0)
    computed = totals.withColumn("computed_nrr", F.round(rate_for - rate_against, 3))
    reported = (
        w.typed_standings.filter(F.col("team").isNotNull())
        .groupBy("team")
        .agg(F.max(F.round(F.col("net_run_rate").cast("double"), 3)).alias("reported_nrr"))
    )
    out = computed.join(reported, "team", "left")
    return out.withColumn("difference", F.round(F.col("computed_nrr") - F.col("reported_nrr"), 3))


def player_of_match_awards(w: Warehouse) -> DataFrame:
    """Player-of-the-match awards per name, with the player's id when they batted or bowled."""
    awards = (
        w.matches.filter(F.col("match_id").isNotNull() & F.col("player_of_match").isNotNull())
        .select("match_id", "player_of_match")
        .distinct()
        .groupBy(F.col("player_of_match").alias("player_name"))
        .agg(F.count(F.lit(1)).alias("awards"))
    )
    named = awards.join(w.player_ids.select("player_name", "player_id"), "player_name", "left")
    return named.select("player_name", "player_id", "awards")


def umpire_appearances(w: Warehouse) -> DataFrame:
    """Matches each official stood in as on-field umpire, reserve umpire and referee."""
    keyed = w.matches.filter(F.col("match_id").isNotNull())
    roles = keyed.select(
        "match_id",
        F.inline(
            F.array(
                F.struct(F.col("umpire1").alias("official"), F.lit("on_field").alias("role")),
                F.struct(F.col("umpire2").alias("official"), F.lit("on_field").alias("role")),
                F.struct(F.col("reserve_umpire").alias("official"), F.lit("reserve").alias("role")),
                F.struct(F.col("match_referee").alias("official"), F.lit("referee").alias("role")),
            )
        ),
    ).filter(F.col("official").isNotNull() & ~F.col("official").isin("", "N/A"))
    role = F.col("role")
    per_match = roles.groupBy("official", "match_id").agg(
        F.max((role == "on_field").cast("int")).alias("_on"),
        F.max((role == "reserve").cast("int")).alias("_res"),
        F.max((role == "referee").cast("int")).alias("_ref"),
    )
    return per_match.groupBy("official").agg(
        F.sum("_on").cast("bigint").alias("on_field"),
        F.sum("_res").cast("bigint").alias("reserve"),
        F.sum("_ref").cast("bigint").alias("referee"),
    )


def win_margin_summary(w: Warehouse) -> DataFrame:
    """Per match type: wins by runs and by wickets with the average margin of each."""
    decided = (
        w.matches.filter(F.col("match_id").isNotNull() & F.col("winner").isNotNull())
        .select("match_id", "match_type", "winner", "winner_runs", "winner_wickets")
        .distinct()
    )
    by_runs = F.col("winner_runs") > 0
    by_wickets = F.col("winner_wickets") > 0
    return decided.groupBy("match_type").agg(
        F.count_if(by_runs).alias("by_runs"),
        F.avg(F.when(by_runs, F.col("winner_runs"))).alias("avg_runs_margin"),
        F.count_if(by_wickets).alias("by_wickets"),
        F.avg(F.when(by_wickets, F.col("winner_wickets"))).alias("avg_wickets_margin"),
    )


def chasing_success_by_venue(w: Warehouse) -> DataFrame:
    """Share of decided matches per venue key won by the side batting second (won by wickets)."""
    decided = (
        w.matches.filter(F.col("match_id").isNotNull() & F.col("winner").isNotNull())
        .select("match_id", "venue_id", "winner_wickets")
        .distinct()
    )
    counts = decided.groupBy("venue_id").agg(
        F.count(F.lit(1)).alias("decided"), F.count_if(F.col("winner_wickets") > 0).alias("chasing_wins")
    )
    return counts.withColumn("chasing_share", F.col("chasing_wins") / F.col("decided"))


def team_season_summary(w: Warehouse) -> DataFrame:
    """Runs scored and conceded, wickets lost and taken, per team, in one pass over deliveries."""
    wicket = _is_wicket().cast("int")
    sides = w.deliveries.select(
        F.inline(
            F.array(
                F.struct(F.col("batting_team").alias("team"), _runs().alias("rs"), wicket.alias("wl"), F.lit(0).alias("rc"), F.lit(0).alias("wt")),
                F.struct(F.col("bowling_team").alias("team"), F.lit(0).alias("rs"), F.lit(0).alias("wl"), _runs().alias("rc"), wicket.alias("wt")),
            )
        )
    )
    return sides.groupBy("team").agg(
        F.coalesce(F.sum("rs"), F.lit(0)).cast("bigint").alias("runs_scored"),
        F.coalesce(F.sum("wl"), F.lit(0)).cast("bigint").alias("wickets_lost"),
        F.coalesce(F.sum("rc"), F.lit(0)).cast("bigint").alias("runs_conceded"),
        F.coalesce(F.sum("wt"), F.lit(0)).cast("bigint").alias("wickets_taken"),
    )


def run_innings_totals(spark: SparkSession, root: str) -> DataFrame:
    return innings_totals(Warehouse.from_parquet(spark, root))


def run_over_by_over_runs(spark: SparkSession, root: str) -> DataFrame:
    return over_by_over_runs(Warehouse.from_parquet(spark, root))


def run_phase_scoring(spark: SparkSession, root: str) -> DataFrame:
    return phase_scoring(Warehouse.from_parquet(spark, root))


def run_team_results(spark: SparkSession, root: str) -> DataFrame:
    return team_results(Warehouse.from_parquet(spark, root))


def run_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return head_to_head(Warehouse.from_parquet(spark, root))


def run_toss_impact(spark: SparkSession, root: str) -> DataFrame:
    return toss_impact(Warehouse.from_parquet(spark, root))


def run_venue_scoring(spark: SparkSession, root: str) -> DataFrame:
    return venue_scoring(Warehouse.from_parquet(spark, root))


def run_standings_from_results(spark: SparkSession, root: str) -> DataFrame:
    return standings_from_results(Warehouse.from_parquet(spark, root))


def run_net_run_rate(spark: SparkSession, root: str) -> DataFrame:
    return net_run_rate(Warehouse.from_parquet(spark, root))


def run_player_of_match_awards(spark: SparkSession, root: str) -> DataFrame:
    return player_of_match_awards(Warehouse.from_parquet(spark, root))


def run_umpire_appearances(spark: SparkSession, root: str) -> DataFrame:
    return umpire_appearances(Warehouse.from_parquet(spark, root))


def run_win_margin_summary(spark: SparkSession, root: str) -> DataFrame:
    return win_margin_summary(Warehouse.from_parquet(spark, root))


def run_chasing_success_by_venue(spark: SparkSession, root: str) -> DataFrame:
    return chasing_success_by_venue(Warehouse.from_parquet(spark, root))


def run_team_season_summary(spark: SparkSession, root: str) -> DataFrame:
    return team_season_summary(Warehouse.from_parquet(spark, root))


# The same reports in plain SQL (DuckDB dialect), for tests.

INNINGS_TOTALS_SQL_CTES = """
, innings_totals AS (
  SELECT match_id, innings, min(batting_team) AS batting_team, CAST(sum(runs_off_bat + extras) AS BIGINT) AS runs,
         count(*) FILTER (WHERE wicket_type NOT IN ('N/A', 'retired hurt')) AS wickets, count(*) AS balls
  FROM deliveries WHERE match_id IS NOT NULL GROUP BY match_id, innings)
"""

INNINGS_TOTALS_SQL = WAREHOUSE_TABLES_SQL + INNINGS_TOTALS_SQL_CTES + "SELECT * FROM innings_totals"

OVER_BY_OVER_RUNS_SQL = WAREHOUSE_TABLES_SQL + """
SELECT match_id, innings, CAST(floor(ball) AS INTEGER) AS over, CAST(sum(runs_off_bat + extras) AS BIGINT) AS runs,
       count(*) FILTER (WHERE wicket_type NOT IN ('N/A', 'retired hurt')) AS wickets, count(*) AS balls
FROM deliveries WHERE match_id IS NOT NULL AND ball IS NOT NULL GROUP BY ALL
"""

PHASE_SCORING_SQL = WAREHOUSE_TABLES_SQL + """
SELECT batting_team, phase, runs, balls, runs * 6 / balls AS run_rate FROM (
  SELECT batting_team,
         CASE WHEN floor(ball) <= 9 THEN 'powerplay' WHEN floor(ball) <= 39 THEN 'middle' ELSE 'death' END AS phase,
         CAST(sum(runs_off_bat + extras) AS BIGINT) AS runs, count(*) AS balls
  FROM deliveries WHERE ball IS NOT NULL GROUP BY ALL)
"""

TEAM_RESULTS_SQL = WAREHOUSE_TABLES_SQL + """
, sides AS (
  SELECT team1 AS team, match_id, winner FROM matches WHERE match_id IS NOT NULL
  UNION ALL SELECT team2, match_id, winner FROM matches WHERE match_id IS NOT NULL)
SELECT team, count(DISTINCT match_id) AS played,
       count(DISTINCT CASE WHEN winner = team THEN match_id END) AS won,
       count(DISTINCT CASE WHEN winner IS NOT NULL AND winner <> team THEN match_id END) AS lost,
       count(DISTINCT CASE WHEN winner IS NULL THEN match_id END) AS no_result
FROM sides GROUP BY team
"""

HEAD_TO_HEAD_SQL = WAREHOUSE_TABLES_SQL + """
, pairs AS (
  SELECT least(team1, team2) AS team_a, greatest(team1, team2) AS team_b, match_id, winner
  FROM matches WHERE match_id IS NOT NULL)
SELECT team_a, team_b, count(DISTINCT match_id) AS matches,
       count(DISTINCT CASE WHEN winner = team_a THEN match_id END) AS wins_a,
       count(DISTINCT CASE WHEN winner = team_b THEN match_id END) AS wins_b,
       count(DISTINCT CASE WHEN winner IS NULL THEN match_id END) AS no_result
FROM pairs GROUP BY team_a, team_b
"""

TOSS_IMPACT_SQL = WAREHOUSE_TABLES_SQL + """
SELECT toss_decision, count(*) AS matches, count(*) FILTER (WHERE winner = toss_winner) AS toss_winner_won,
       (count(*) FILTER (WHERE winner = toss_winner)) / count(*) AS win_share
FROM (SELECT DISTINCT match_id, toss_decision, toss_winner, winner FROM matches
      WHERE match_id IS NOT NULL AND toss_decision IS NOT NULL AND winner IS NOT NULL)
GROUP BY toss_decision
"""

VENUE_SCORING_SQL = WAREHOUSE_TABLES_SQL + INNINGS_TOTALS_SQL_CTES + """
SELECT v.venue_id, count(DISTINCT i.match_id) AS matches, avg(i.runs) AS avg_first_innings
FROM innings_totals i JOIN (SELECT DISTINCT match_id, venue_id FROM matches WHERE match_id IS NOT NULL) v
  ON i.match_id = v.match_id
WHERE i.innings = 1 GROUP BY v.venue_id
"""

STANDINGS_FROM_RESULTS_SQL = WAREHOUSE_TABLES_SQL + """
, sides AS (
  SELECT team1 AS team, match_id, winner FROM matches WHERE match_id IS NOT NULL AND match_type = 'Group'
  UNION ALL SELECT team2, match_id, winner FROM matches WHERE match_id IS NOT NULL AND match_type = 'Group'),
tally AS (
  SELECT team, count(DISTINCT match_id) AS matches,
         count(DISTINCT CASE WHEN winner = team THEN match_id END) AS won,
         count(DISTINCT CASE WHEN winner IS NOT NULL AND winner <> team THEN match_id END) AS lost,
         count(DISTINCT CASE WHEN winner IS NULL THEN match_id END) AS no_results
  FROM sides GROUP BY team)
SELECT CAST(row_number() OVER (ORDER BY 2 * won + no_results DESC, won DESC, team) AS INTEGER) AS ranking,
       team, matches, won, lost, no_results, 2 * won + no_results AS points
FROM tally
"""

PLAYER_OF_MATCH_AWARDS_SQL = WAREHOUSE_TABLES_SQL + """
SELECT a.player_name, p.player_id, a.awards FROM (
  SELECT player_of_match AS player_name, count(*) AS awards
  FROM (SELECT DISTINCT match_id, player_of_match FROM matches WHERE match_id IS NOT NULL AND player_of_match IS NOT NULL)
  GROUP BY player_of_match) a
LEFT JOIN players p ON a.player_name = p.player_name
"""

UMPIRE_APPEARANCES_SQL = WAREHOUSE_TABLES_SQL + """
, roles AS (
  SELECT match_id, umpire1 AS official, 'on_field' AS role FROM matches WHERE match_id IS NOT NULL
  UNION ALL SELECT match_id, umpire2, 'on_field' FROM matches WHERE match_id IS NOT NULL
  UNION ALL SELECT match_id, reserve_umpire, 'reserve' FROM matches WHERE match_id IS NOT NULL
  UNION ALL SELECT match_id, match_referee, 'referee' FROM matches WHERE match_id IS NOT NULL)
SELECT official, count(DISTINCT CASE WHEN role = 'on_field' THEN match_id END) AS on_field,
       count(DISTINCT CASE WHEN role = 'reserve' THEN match_id END) AS reserve,
       count(DISTINCT CASE WHEN role = 'referee' THEN match_id END) AS referee
FROM roles WHERE official IS NOT NULL AND official NOT IN ('', 'N/A') GROUP BY official
"""

WIN_MARGIN_SUMMARY_SQL = WAREHOUSE_TABLES_SQL + """
SELECT match_type, count(*) FILTER (WHERE winner_runs > 0) AS by_runs,
       avg(winner_runs) FILTER (WHERE winner_runs > 0) AS avg_runs_margin,
       count(*) FILTER (WHERE winner_wickets > 0) AS by_wickets,
       avg(winner_wickets) FILTER (WHERE winner_wickets > 0) AS avg_wickets_margin
FROM (SELECT DISTINCT match_id, match_type, winner, winner_runs, winner_wickets FROM matches
      WHERE match_id IS NOT NULL AND winner IS NOT NULL)
GROUP BY match_type
"""

CHASING_SUCCESS_BY_VENUE_SQL = WAREHOUSE_TABLES_SQL + """
SELECT venue_id, count(*) AS decided, count(*) FILTER (WHERE winner_wickets > 0) AS chasing_wins,
       (count(*) FILTER (WHERE winner_wickets > 0)) / count(*) AS chasing_share
FROM (SELECT DISTINCT match_id, venue_id, winner_wickets FROM matches WHERE match_id IS NOT NULL AND winner IS NOT NULL)
GROUP BY venue_id
"""

TEAM_SEASON_SUMMARY_SQL = WAREHOUSE_TABLES_SQL + """
, sides AS (
  SELECT batting_team AS team, runs_off_bat + extras AS rs,
         CASE WHEN wicket_type NOT IN ('N/A', 'retired hurt') THEN 1 ELSE 0 END AS wl, 0 AS rc, 0 AS wt FROM deliveries
  UNION ALL
  SELECT bowling_team, 0, 0, runs_off_bat + extras,
         CASE WHEN wicket_type NOT IN ('N/A', 'retired hurt') THEN 1 ELSE 0 END FROM deliveries)
SELECT team, CAST(coalesce(sum(rs), 0) AS BIGINT) AS runs_scored, CAST(coalesce(sum(wl), 0) AS BIGINT) AS wickets_lost,
       CAST(coalesce(sum(rc), 0) AS BIGINT) AS runs_conceded, CAST(coalesce(sum(wt), 0) AS BIGINT) AS wickets_taken
FROM sides GROUP BY team
"""
