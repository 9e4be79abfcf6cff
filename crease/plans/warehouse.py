"""The warehouse tables: typed inputs, dimensions, cleaned deliveries and the fact.

Each builder is a pure DataFrame function; ``Warehouse`` wires them together
over one set of raw inputs and builds every table at most once per plan.

Scale notes
-----------
* Deliveries are by far the largest input; every builder over them is a
  single scan followed by map-side-combined aggregates or a lookup join.
* Lookups joined to deliveries-sized data (match keys, player ids) are first
  written as small tables under the checkpoint folder. That cuts their
  lineage, computes them once, and gives an exact row count, so they are
  broadcast only when proven small; beyond the limit the join shuffles and
  adaptive execution splits skewed keys.
* Player ids are dense over the whole name set without funnelling the names
  through one task (see ``dense_ids``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease import schemas
from crease.functions.keys import match_key, season_key, state_code, venue_key
from crease.functions.rates import economy_rate, player_role, strike_rate
from crease.operators.joins import DEFAULT_BROADCAST_ROWS, materialized_lookup
from crease.operators.keys import dense_ids, key_map, sequence_within
from crease.operators.mapping import (
    apply_mapping,
    blank_to_sentinel,
    drop_null_keys,
    fill_nulls,
    project,
    with_constants,
    with_defaults,
    zero_fill,
)
from crease.sources.raw import (
    read_csv_text,
    read_json_array,
    read_parquet_table,
    read_table,
    try_read,
)
from crease.sources.scratch import new_run_folder

DEFAULT_SEASON = "2023/24"
DEFAULT_COUNTRY = "India"
UNKNOWN_VENUE_ID = "UNK01"
# Dismissals credited to the bowler (case-sensitive).
BOWLER_WICKET_TYPES = ("bowled", "caught", "lbw", "stumped", "caught and bowled", "hit wicket")
# Dismissal kinds that do not cost the batting side a wicket.
NON_WICKET_TYPES = ("N/A", "retired hurt")


# --------------------------------------------------------------------------
# Raw inputs
# --------------------------------------------------------------------------


@dataclass
class RawTables:
    """The four raw inputs. ``stadiums`` is None when the stadium input is missing."""

    deliveries: DataFrame
    matches: DataFrame
    standings: DataFrame
    stadiums: DataFrame | None

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str) -> RawTables:
        """Parquet copies under ``root``: deliveries_raw, matches_raw, standings_raw, stadiums_raw."""
        return cls(
            deliveries=read_parquet_table(spark, root, "deliveries_raw"),
            matches=read_parquet_table(spark, root, "matches_raw"),
            standings=read_parquet_table(spark, root, "standings_raw"),
            stadiums=try_read(read_parquet_table, spark, root, "stadiums_raw"),
        )

    @classmethod
    def from_landing(cls, spark: SparkSession, batch: str) -> RawTables:
        """A landing batch folder: deliveries.csv, matches.csv, points_table.csv, stadiums.json."""
        batch = batch.rstrip("/")
        stadiums = try_read(read_json_array, spark, f"{batch}/stadiums.json")
        return cls(
            deliveries=read_csv_text(spark, f"{batch}/deliveries.csv", keep_exact=False),
            matches=read_csv_text(spark, f"{batch}/matches.csv", keep_exact=False),
            standings=read_csv_text(spark, f"{batch}/points_table.csv", keep_exact=False),
            stadiums=stadiums,
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str, tables: dict[str, str], stadium_file: str) -> RawTables:
        """Catalog tables for deliveries, matches and standings, and a JSON array of stadium records."""
        inputs = {name: read_table(spark, database, table) for name, table in tables.items()}
        return cls(stadiums=try_read(read_json_array, spark, stadium_file), **inputs)


# --------------------------------------------------------------------------
# Typed inputs
# --------------------------------------------------------------------------


def typed_deliveries(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The nineteen mapped delivery columns, matched by name, integers narrowed to int."""
    return apply_mapping(raw, schemas.DELIVERIES_MAPPING, keep)


def typed_matches(raw: DataFrame) -> DataFrame:
    """The eighteen mapped match-header columns in mapping order; the date stays text."""
    return apply_mapping(raw, schemas.MATCHES_MAPPING)


def typed_standings(raw: DataFrame) -> DataFrame:
    """The points table with warehouse names; score texts become ``for`` and ``against``."""
    return apply_mapping(raw, schemas.STANDINGS_MAPPING)


def typed_stadiums(raw: DataFrame) -> DataFrame:
    return apply_mapping(raw, schemas.STADIUMS_MAPPING)


# --------------------------------------------------------------------------
# Dimensions
# --------------------------------------------------------------------------


def venues_with_position(stadiums: DataFrame, default_country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Venues from stadium records, keeping ``pos`` for the venue lookup.

    Missing venue, city or state become '', a missing country the default.
    Records sharing a state code are numbered 1, 2, ... in ``pos`` order, even
    when different states share the code, and ``venue_id`` is the code plus
    that number with at least two digits. Stadium records are a small list
    that grows with the number of grounds, not with matches or deliveries, so
    one window task per code is bounded.
    """
    typed = with_defaults(
        typed_stadiums(stadiums),
        {"venue": "", "city": "", "state": "", "country": default_country},
    )
    coded = typed.withColumn("_code", state_code(F.col("state")))
    numbered = sequence_within(coded, ["_code"], ["pos"], "_seq")
    return numbered.select(
        venue_key(F.col("_code"), F.col("_seq")).alias("venue_id"),
        "venue", "city", "state", "country", "pos",
    )


def venues_from_matches_with_position(matches: DataFrame, default_country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Fallback venues: distinct (venue, city) pairs of the match headers.

    Pairs are numbered in ascending (venue, city) order, NULLs first, as
    UN01, UN02, ...; the number doubles as the lookup position.
    """
    pairs = typed_matches(matches).select("venue", "city").distinct()
    numbered = dense_ids(pairs, ["venue", "city"], "_seq")
    return numbered.select(
        F.format_string("UN%02d", F.col("_seq")).alias("venue_id"),
        "venue",
        "city",
        F.lit("Unknown").alias("state"),
        F.lit(default_country).alias("country"),
        F.col("_seq").cast("bigint").alias("pos"),
    )


def build_venues(stadiums: DataFrame, default_country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The venues dimension from stadium records."""
    return venues_with_position(stadiums, default_country).select(*schemas.VENUES_COLUMNS)


def build_venues_from_matches(matches: DataFrame, default_country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The venues dimension from match headers, used when there are no stadium records."""
    return venues_from_matches_with_position(matches, default_country).select(*schemas.VENUES_COLUMNS)


def venue_lookup(venues_with_pos: DataFrame) -> DataFrame:
    """venue -> venue_id, the record with the greatest ``pos`` winning for a repeated name."""
    return key_map(venues_with_pos, "venue", "venue_id", order="pos")


def build_points(standings: DataFrame, season: str = DEFAULT_SEASON) -> DataFrame:
    """The points_table dimension: zeroed missing counts, the season and a season_id."""
    typed = fill_nulls(typed_standings(standings), {"tie": 0, "no_results": 0, "net_run_rate": 0.0})
    seasoned = with_constants(typed, {"season": season})
    return seasoned.withColumn("season_id", season_key(F.col("season"), F.col("ranking"))).select(*schemas.POINTS_COLUMNS)


def build_matches(
    matches: DataFrame, points: DataFrame, venue_ids: DataFrame, season: str = DEFAULT_SEASON
) -> DataFrame:
    """The matches dimension.

    Each header joins the standings rows of its team1 (a team listed twice
    duplicates its matches, an unranked one gets ranking 0). ``season_id`` and
    ``match_id`` derive from that ranking; ``venue_id`` comes from the venue
    lookup, 'UNK01' when the ground is unknown. Blank referees become 'N/A'
    and missing margins 0. Both lookups are tiny, so Spark broadcasts them
    from their file statistics.
    """
    typed = typed_matches(matches)
    typed = blank_to_sentinel(typed, ["match_referee"])
    typed = fill_nulls(typed, {"winner_wickets": 0, "winner_runs": 0})
    ranks = points.select(F.col("team").alias("_rank_team"), F.col("ranking").alias("_team1_ranking"))
    ranked = typed.join(ranks, typed["team1"] == ranks["_rank_team"], "left")
    season_id = season_key(F.lit(season), F.coalesce(F.col("_team1_ranking"), F.lit(0)))
    keyed = ranked.withColumns(
        {"season_id": season_id, "match_id": match_key(season_id, F.col("match_number"))}
    )
    venues = venue_ids.select(F.col("venue").alias("_venue"), F.col("venue_id"))
    placed = keyed.join(venues, keyed["venue"] == venues["_venue"], "left").withColumn(
        "venue_id", F.coalesce(F.col("venue_id"), F.lit(UNKNOWN_VENUE_ID))
    )
    return project(placed, schemas.MATCHES_COLUMNS)


def match_lookup(matches_dim: DataFrame) -> DataFrame:
    """match_number -> match_id, the greatest key by code point for a repeated number."""
    return key_map(matches_dim.select("match_number", "match_id"), "match_number", "match_id")


def build_deliveries(deliveries: DataFrame, match_ids: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The deliveries table: one row per raw delivery, repeats kept.

    Missing extras of each kind become 0.0, blank dismissals 'N/A', and the
    raw match number is replaced by the composite key: 'Unknown-<n>' when no
    header carries the number, NULL when the number is NULL. ``match_ids``
    has one row per number, so the join never adds rows. Columns named in
    ``keep`` are carried through first.
    """
    typed = typed_deliveries(deliveries, keep)
    typed = fill_nulls(typed, {"wides": 0.0, "legbyes": 0.0, "byes": 0.0, "noballs": 0.0})
    typed = blank_to_sentinel(typed, ["wicket_type", "player_dismissed"])
    lookup = match_ids.select(F.col("match_number").alias("_number"), F.col("match_id").alias("_key"))
    joined = typed.join(lookup, typed["match_id"] == lookup["_number"], "left")
    rekeyed = joined.withColumn(
        "match_id",
        F.coalesce(F.col("_key"), F.concat(F.lit("Unknown-"), F.col("match_id").cast("string"))),
    )
    return project(rekeyed, [*keep, *schemas.DELIVERIES_COLUMNS])


def player_appearances(deliveries: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """(player_name, team, side) for striker, non-striker and bowler of every row, in one scan.

    ``keep`` names columns carried along unchanged (a batch number, for instance).
    """
    return deliveries.select(
        *keep,
        F.inline(
            F.array(
                F.struct(F.col("striker").alias("player_name"), F.col("batting_team").alias("team"), F.lit("striker").alias("side")),
                F.struct(F.col("non_striker").alias("player_name"), F.col("batting_team").alias("team"), F.lit("non_striker").alias("side")),
                F.struct(F.col("bowler").alias("player_name"), F.col("bowling_team").alias("team"), F.lit("bowler").alias("side")),
            )
        )
    )


def smallest_team(appearances: DataFrame) -> DataFrame:
    """Every name with the smallest of its teams by code point.

    Spark sorts all rows of a task to take the least of a text. Pairs of name and team are
    made distinct before, which takes no sort and leaves few of them. The repartition keeps
    the optimizer from folding both steps into one.
    """
    pairs = appearances.select("player_name", "team").distinct().repartition("player_name")
    return pairs.groupBy("player_name").agg(F.min("team").alias("team"))


def build_players(deliveries: DataFrame) -> DataFrame:
    """The players dimension: every name that batted, stood at the other end or bowled.

    NULL names are dropped ('' is a name). A name under several teams keeps
    the smallest team by code point. Ids run 1..N in binary name order.
    """
    names = smallest_team(drop_null_keys(player_appearances(deliveries), ["player_name"]))
    return dense_ids(names, ["player_name"], "player_id").select(*schemas.PLAYERS_COLUMNS)


# --------------------------------------------------------------------------
# Fact
# --------------------------------------------------------------------------


def batting_stats(deliveries: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (match_id, striker): runs, balls (every row with a match key), fours and sixes.

    ``by`` adds leading grouping columns (a batch number, for instance).
    """
    runs = F.col("runs_off_bat")
    return deliveries.groupBy(*by, "match_id", F.col("striker").alias("player_name")).agg(
        F.sum(runs).cast("bigint").alias("runs_scored"),
        F.count("match_id").alias("balls_faced"),
        F.count_if(runs == 4).alias("fours"),
        F.count_if(runs == 6).alias("sixes"),
    )


def bowling_stats(
    deliveries: DataFrame, wicket_types=BOWLER_WICKET_TYPES, by: tuple[str, ...] = ()
) -> DataFrame:
    """Per (match_id, bowler): balls, extras, runs off the bat conceded, bowler's wickets."""
    return deliveries.groupBy(*by, "match_id", F.col("bowler").alias("player_name")).agg(
        F.count("match_id").alias("balls_bowled"),
        F.sum("extras").cast("bigint").alias("extras"),
        F.sum("runs_off_bat").cast("bigint").alias("runs_given"),
        F.count_if(F.col("wicket_type").isin(*wicket_types)).alias("wickets"),
    )


_MEASURES = ["runs_scored", "balls_faced", "fours", "sixes", "balls_bowled", "extras", "runs_given", "wickets"]


def figures_by_side(
    deliveries: DataFrame, by: tuple[str, ...] = (), wicket_types=BOWLER_WICKET_TYPES, with_partners: bool = False
) -> DataFrame:
    """Batting and bowling figures per (match_id, player_name) in one pass over deliveries.

    Every delivery is stacked as a batting entry (its striker) and a bowling
    entry (its bowler), and a single aggregation sums both kinds of figures:
    one scan, one shuffle of map-side partial aggregates, and no join. An
    entry pairs with the other side only when its match key and name are both
    known; otherwise ``side`` keeps batting and bowling apart, exactly as a
    full outer join on the two keys would. ``by`` adds leading grouping
    columns (a batch number, for instance). Measures of the missing side are
    NULL; ``batted`` and ``bowled`` say which sides occurred.

    ``with_partners`` also enters each non-striker, without figures, and keeps
    the figures for each ``team`` apart.
    """
    people = [
        F.struct(F.col("striker").alias("player_name"), F.lit(True).alias("_bat"), F.col("batting_team").alias("_team")),
        F.struct(F.col("bowler").alias("player_name"), F.lit(False).alias("_bat"), F.col("bowling_team").alias("_team")),
    ]
    if with_partners:
        people.append(F.struct(F.col("non_striker").alias("player_name"), F.lit(None).cast("boolean").alias("_bat"), F.col("batting_team").alias("_team")))
    entries = deliveries.select(*by, "match_id", "runs_off_bat", "extras", "wicket_type", F.inline(F.array(*people)))
    bat, bowl = F.col("_bat"), ~F.col("_bat")
    keyed = F.col("match_id").isNotNull()
    runs = F.col("runs_off_bat")
    side = (
        F.when(keyed & F.col("player_name").isNotNull(), F.lit("both"))
        .when(bat, F.lit("bat"))
        .when(bowl, F.lit("bowl"))
        .otherwise(F.lit("partner"))
    )
    team = [F.col("_team").alias("team")] if with_partners else []
    return entries.groupBy(*by, "match_id", "player_name", side.alias("side"), *team).agg(
        F.sum(F.when(bat, runs)).cast("bigint").alias("runs_scored"),
        F.count_if(bat & keyed).alias("balls_faced"),
        F.count_if(bat & (runs == 4)).alias("fours"),
        F.count_if(bat & (runs == 6)).alias("sixes"),
        F.count_if(bowl & keyed).alias("balls_bowled"),
        F.sum(F.when(bowl, F.col("extras"))).cast("bigint").alias("extras"),
        F.sum(F.when(bowl, runs)).cast("bigint").alias("runs_given"),
        F.count_if(bowl & F.col("wicket_type").isin(*wicket_types)).alias("wickets"),
        F.max(bat).alias("batted"),
        F.max(bowl).alias("bowled"),
    )


def player_match_figures(deliveries: DataFrame) -> DataFrame:
    """Batting and bowling figures merged per (match_id, player_name), with the role."""
    figures = zero_fill(figures_by_side(deliveries), _MEASURES)
    return figures.select(
        "match_id",
        "player_name",
        player_role(F.col("batted"), F.col("bowled")).alias("role"),
        *[F.col(c).cast("bigint").alias(c) for c in _MEASURES],
    )


def build_player_stats(deliveries: DataFrame, players: DataFrame) -> DataFrame:
    """The player_stats fact: figures per match and player, with ids and rates."""
    figures = player_match_figures(deliveries)
    ids = players.select(F.col("player_name").alias("_name"), "player_id")
    joined = figures.join(ids, figures["player_name"] == ids["_name"], "left")
    return joined.select(
        "match_id", "player_id", "role", *_MEASURES,
        strike_rate(F.col("runs_scored"), F.col("balls_faced")).alias("strike_rate"),
        economy_rate(F.col("runs_given"), F.col("balls_bowled")).alias("economy_rate"),
    )


# --------------------------------------------------------------------------
# The warehouse over one set of inputs
# --------------------------------------------------------------------------


class Warehouse:
    """All warehouse tables over one set of raw inputs, each built once.

    ``materialize_lookups`` writes the match-key and player-id lookups as
    small tables under the checkpoint folder before they are joined to
    deliveries-sized data (exact size for the broadcast decision, one
    computation, lineage cut). Tests of pure plans can turn it off.
    """

    def __init__(
        self,
        raw: RawTables,
        season: str = DEFAULT_SEASON,
        default_country: str = DEFAULT_COUNTRY,
        broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
        materialize_lookups: bool = True,
    ):
        self.raw = raw
        self.season = season
        self.default_country = default_country
        self.broadcast_rows = broadcast_rows
        self.materialize_lookups = materialize_lookups

    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str, **options) -> Warehouse:
        return cls(RawTables.from_parquet(spark, root), **options)

    @property
    def spark(self) -> SparkSession:
        return self.raw.deliveries.sparkSession

    def _lookup(self, df: DataFrame, label: str) -> DataFrame:
        if not self.materialize_lookups:
            return df
        return materialized_lookup(df, new_run_folder(self.spark, label), self.broadcast_rows)

    # typed inputs --------------------------------------------------------
    @cached_property
    def typed_deliveries(self) -> DataFrame:
        return typed_deliveries(self.raw.deliveries)

    @cached_property
    def typed_matches(self) -> DataFrame:
        return typed_matches(self.raw.matches)

    @cached_property
    def typed_standings(self) -> DataFrame:
        return typed_standings(self.raw.standings)

    # dimensions ----------------------------------------------------------
    @cached_property
    def uses_stadium_records(self) -> bool:
        """False when the stadium input is missing or has no rows (venues then come from matches)."""
        return self.raw.stadiums is not None and not self.raw.stadiums.isEmpty()

    @cached_property
    def venues_with_position(self) -> DataFrame:
        if self.uses_stadium_records:
            return venues_with_position(self.raw.stadiums, self.default_country)
        return venues_from_matches_with_position(self.raw.matches, self.default_country)

    @cached_property
    def venues(self) -> DataFrame:
        return self.venues_with_position.select(*schemas.VENUES_COLUMNS)

    @cached_property
    def venue_ids(self) -> DataFrame:
        return venue_lookup(self.venues_with_position)

    @cached_property
    def points_table(self) -> DataFrame:
        return build_points(self.raw.standings, self.season)

    @cached_property
    def matches(self) -> DataFrame:
        return build_matches(self.raw.matches, self.points_table, self.venue_ids, self.season)

    @cached_property
    def match_ids(self) -> DataFrame:
        """match_number -> match_id, broadcast when proven small.

        The lookup has at most one row per match-header row, so a small header
        table (counted from file metadata for Parquet) proves it small without
        storing it first.
        """
        lookup = match_lookup(self.matches)
        if self.materialize_lookups and self.raw.matches.count() <= self.broadcast_rows:
            return F.broadcast(lookup)
        return self._lookup(lookup, "match-ids")

    @cached_property
    def deliveries(self) -> DataFrame:
        return build_deliveries(self.raw.deliveries, self.match_ids)

    @cached_property
    def players(self) -> DataFrame:
        return build_players(self.raw.deliveries)

    @cached_property
    def player_ids(self) -> DataFrame:
        """The players dimension as a lookup, broadcast when proven small.

        Players are numbered from bucketed names that ``dense_ids`` has already
        stored, so the lineage is cut there and counting them is cheap; no
        second copy is written.
        """
        if not self.materialize_lookups:
            return self.players
        return F.broadcast(self.players) if self.players.count() <= self.broadcast_rows else self.players

    # fact ----------------------------------------------------------------
    @cached_property
    def player_stats(self) -> DataFrame:
        return build_player_stats(self.deliveries, self.player_ids)

    def tables(self) -> dict[str, DataFrame]:
        """The five dimension-job tables by name, in build order."""
        return {
            "venues": self.venues,
            "points_table": self.points_table,
            "matches": self.matches,
            "deliveries": self.deliveries,
            "players": self.players,
        }


# --------------------------------------------------------------------------
# The same tables stated in plain SQL (DuckDB dialect), for tests.
# Views deliveries_raw, matches_raw, standings_raw and stadiums_raw must exist.
# Rates round the decimal text of the double, which is how Spark rounds.
# --------------------------------------------------------------------------

WAREHOUSE_TABLES_SQL = r"""
WITH
typed_deliveries AS (
  SELECT TRY_CAST(match_id AS INTEGER) AS match_id, season,
         CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(TRY_STRPTIME(start_date, '%Y-%m-%d') AS DATE) END AS start_date,
         venue, TRY_CAST(innings AS INTEGER) AS innings, CAST(ball AS FLOAT) AS ball,
         batting_team, bowling_team, striker, non_striker, bowler,
         TRY_CAST(runs_off_bat AS INTEGER) AS runs_off_bat, TRY_CAST(extras AS INTEGER) AS extras,
         wides, legbyes, byes, noballs, wicket_type, player_dismissed
  FROM deliveries_raw),
typed_matches AS (
  SELECT season, team1, team2, date, TRY_CAST(match_number AS INTEGER) AS match_number, venue, city,
         toss_winner, toss_decision, player_of_match, umpire1, umpire2, reserve_umpire, match_referee,
         winner, TRY_CAST(winner_wickets AS INTEGER) AS winner_wickets, match_type,
         TRY_CAST(winner_runs AS INTEGER) AS winner_runs
  FROM matches_raw),
typed_standings AS (
  SELECT TRY_CAST(ranking AS INTEGER) AS ranking, team, TRY_CAST(matches AS INTEGER) AS matches,
         TRY_CAST(won AS INTEGER) AS won, TRY_CAST(lost AS INTEGER) AS lost, TRY_CAST(tie AS INTEGER) AS tie,
         TRY_CAST(no_results AS INTEGER) AS no_results, TRY_CAST(points AS INTEGER) AS points,
         CAST(net_run_rate AS FLOAT) AS net_run_rate, runs_for AS "for", runs_against AS against
  FROM standings_raw),
points_table AS (
  SELECT ranking, team, matches, won, lost, coalesce(tie, 0) AS tie, coalesce(no_results, 0) AS no_results,
         points, coalesce(net_run_rate, CAST(0 AS FLOAT)) AS net_run_rate, "for", against,
         '2023/24' AS season, 'S2023-' || CAST(ranking AS VARCHAR) AS season_id
  FROM typed_standings),
stadiums AS (
  SELECT pos, coalesce(venue, '') AS venue, coalesce(city, '') AS city, coalesce(state, '') AS state,
         coalesce(country, 'India') AS country
  FROM stadiums_raw),
stadium_initials AS (
  SELECT *, array_to_string(list_transform(list_filter(string_split_regex(upper(state), '\s+'),
                                                       lambda w: length(w) > 0), lambda w: substr(w, 1, 1)), '') AS initials
  FROM stadiums),
stadium_codes AS (
  SELECT *, CASE WHEN length(initials) < 2 THEN substr(upper(state), 1, 2) ELSE initials END AS code
  FROM stadium_initials),
venues_pos AS (
  SELECT printf('%s%02d', code, row_number() OVER (PARTITION BY code ORDER BY pos)) AS venue_id,
         venue, city, state, country, pos
  FROM stadium_codes),
venues AS (SELECT venue_id, venue, city, state, country FROM venues_pos),
venue_ids AS (SELECT venue, arg_max(venue_id, pos) AS venue_id FROM venues_pos GROUP BY venue),
matches AS (
  SELECT 'S2023-' || CAST(coalesce(p.ranking, 0) AS VARCHAR) AS season_id, m.match_number,
         'S2023-' || CAST(coalesce(p.ranking, 0) AS VARCHAR) || '-M' || CAST(m.match_number AS VARCHAR) AS match_id,
         m.team1, m.team2, m.date, coalesce(v.venue_id, 'UNK01') AS venue_id, m.toss_winner, m.toss_decision,
         m.player_of_match, m.umpire1, m.umpire2, m.reserve_umpire,
         CASE WHEN m.match_referee IS NULL OR m.match_referee = '' THEN 'N/A' ELSE m.match_referee END AS match_referee,
         m.winner, coalesce(m.winner_wickets, 0) AS winner_wickets, m.match_type, coalesce(m.winner_runs, 0) AS winner_runs
  FROM typed_matches m
  LEFT JOIN points_table p ON m.team1 = p.team
  LEFT JOIN venue_ids v ON m.venue = v.venue),
match_ids AS (
  SELECT match_number, max(match_id) AS match_id FROM matches WHERE match_number IS NOT NULL GROUP BY match_number),
deliveries AS (
  SELECT coalesce(k.match_id, 'Unknown-' || CAST(d.match_id AS VARCHAR)) AS match_id, d.innings, d.ball,
         d.batting_team, d.bowling_team, d.striker, d.non_striker, d.bowler, d.runs_off_bat, d.extras,
         coalesce(d.wides, 0.0) AS wides, coalesce(d.legbyes, 0.0) AS legbyes, coalesce(d.byes, 0.0) AS byes,
         coalesce(d.noballs, 0.0) AS noballs,
         CASE WHEN d.wicket_type IS NULL OR d.wicket_type = '' THEN 'N/A' ELSE d.wicket_type END AS wicket_type,
         CASE WHEN d.player_dismissed IS NULL OR d.player_dismissed = '' THEN 'N/A' ELSE d.player_dismissed END AS player_dismissed
  FROM typed_deliveries d LEFT JOIN match_ids k ON d.match_id = k.match_number),
appearances AS (
  SELECT striker AS player_name, batting_team AS team, 'striker' AS side FROM deliveries_raw
  UNION ALL SELECT non_striker, batting_team, 'non_striker' FROM deliveries_raw
  UNION ALL SELECT bowler, bowling_team, 'bowler' FROM deliveries_raw),
players AS (
  SELECT player_name, team, CAST(row_number() OVER (ORDER BY player_name) AS INTEGER) AS player_id
  FROM (SELECT player_name, min(team) AS team FROM appearances WHERE player_name IS NOT NULL GROUP BY player_name)),
batting AS (
  SELECT match_id, striker AS player_name, CAST(sum(runs_off_bat) AS BIGINT) AS runs_scored,
         count(match_id) AS balls_faced, count(*) FILTER (WHERE runs_off_bat = 4) AS fours,
         count(*) FILTER (WHERE runs_off_bat = 6) AS sixes
  FROM deliveries GROUP BY match_id, striker),
bowling AS (
  SELECT match_id, bowler AS player_name, count(match_id) AS balls_bowled, CAST(sum(extras) AS BIGINT) AS extras,
         CAST(sum(runs_off_bat) AS BIGINT) AS runs_given,
         count(*) FILTER (WHERE wicket_type IN ('bowled', 'caught', 'lbw', 'stumped', 'caught and bowled', 'hit wicket')) AS wickets
  FROM deliveries GROUP BY match_id, bowler),
figures AS (
  SELECT CASE WHEN b.balls_faced IS NOT NULL THEN b.match_id ELSE w.match_id END AS match_id,
         CASE WHEN b.balls_faced IS NOT NULL THEN b.player_name ELSE w.player_name END AS player_name,
         CASE WHEN b.balls_faced IS NOT NULL AND w.balls_bowled IS NOT NULL THEN 'All-rounder'
              WHEN b.balls_faced IS NOT NULL THEN 'Batsman' ELSE 'Bowler' END AS role,
         coalesce(b.runs_scored, 0) AS runs_scored, coalesce(b.balls_faced, 0) AS balls_faced,
         coalesce(b.fours, 0) AS fours, coalesce(b.sixes, 0) AS sixes,
         coalesce(w.balls_bowled, 0) AS balls_bowled, coalesce(w.extras, 0) AS extras,
         coalesce(w.runs_given, 0) AS runs_given, coalesce(w.wickets, 0) AS wickets
  FROM batting b FULL OUTER JOIN bowling w ON b.match_id = w.match_id AND b.player_name = w.player_name),
player_stats_named AS (
  SELECT f.*, p.player_id,
         CASE WHEN f.balls_faced > 0 THEN CAST(round(CAST(CAST(f.runs_scored / f.balls_faced * 100 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) ELSE 0.0 END AS strike_rate,
         CASE WHEN f.balls_bowled > 0 THEN CAST(round(CAST(CAST(f.runs_given / (f.balls_bowled / 6) AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE) ELSE 0.0 END AS economy_rate
  FROM figures f LEFT JOIN players p ON f.player_name = p.player_name),
player_stats AS (
  SELECT match_id, player_id, role, runs_scored, balls_faced, fours, sixes, balls_bowled, extras, runs_given,
         wickets, strike_rate, economy_rate
  FROM player_stats_named)
"""

TYPED_DELIVERIES_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM typed_deliveries"
TYPED_MATCHES_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM typed_matches"
TYPED_STANDINGS_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM typed_standings"
VENUES_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM venues"
POINTS_TABLE_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM points_table"
MATCHES_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM matches"
DELIVERIES_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM deliveries"
PLAYERS_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM players"
PLAYER_STATS_SQL = WAREHOUSE_TABLES_SQL + "SELECT * FROM player_stats"

VENUES_FROM_MATCHES_SQL = r"""
SELECT printf('UN%02d', row_number() OVER (ORDER BY venue ASC NULLS FIRST, city ASC NULLS FIRST)) AS venue_id,
       venue, city, 'Unknown' AS state, 'India' AS country
FROM (SELECT DISTINCT venue, city FROM matches_raw)
"""


# --------------------------------------------------------------------------
# Runners over raw Parquet inputs under ``root``
# --------------------------------------------------------------------------


def run_typed_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return typed_deliveries(read_parquet_table(spark, root, "deliveries_raw"))


def run_typed_matches(spark: SparkSession, root: str) -> DataFrame:
    return typed_matches(read_parquet_table(spark, root, "matches_raw"))


def run_typed_standings(spark: SparkSession, root: str) -> DataFrame:
    return typed_standings(read_parquet_table(spark, root, "standings_raw"))


def run_dim_venues(spark: SparkSession, root: str) -> DataFrame:
    return build_venues(read_parquet_table(spark, root, "stadiums_raw"))


def run_dim_venues_fallback(spark: SparkSession, root: str) -> DataFrame:
    return build_venues_from_matches(read_parquet_table(spark, root, "matches_raw"))


def run_dim_points_table(spark: SparkSession, root: str) -> DataFrame:
    return build_points(read_parquet_table(spark, root, "standings_raw"))


def run_dim_matches(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.from_parquet(spark, root).matches


def run_clean_deliveries(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.from_parquet(spark, root).deliveries


def run_dim_players(spark: SparkSession, root: str) -> DataFrame:
    return build_players(read_parquet_table(spark, root, "deliveries_raw"))


def run_fact_player_stats(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse.from_parquet(spark, root).player_stats

# The warehouse over the raw deliveries with identical resends removed.
DEDUPED_WAREHOUSE_TABLES_SQL = WAREHOUSE_TABLES_SQL.replace(
    "FROM deliveries_raw", "FROM (SELECT DISTINCT * FROM deliveries_raw)"
)
DEDUPED_DELIVERIES_SQL = DEDUPED_WAREHOUSE_TABLES_SQL + "SELECT * FROM deliveries"
DEDUPED_PLAYER_STATS_SQL = DEDUPED_WAREHOUSE_TABLES_SQL + "SELECT * FROM player_stats"
