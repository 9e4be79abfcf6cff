"""Hand-worked figures and edge cases, on small made-up rows built here."""

import json
import os

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from crease import schemas
from crease.functions.keys import state_code
from crease.functions.rates import economy_rate, strike_rate
from crease.operators.keys import dense_ids
from crease.plans import warehouse as wh
from crease.plans.warehouse import RawTables, Warehouse
from crease.sources.raw import read_csv_text, read_json_array

RAW_DELIVERIES = (
    "match_id bigint, season string, start_date string, venue string, innings bigint, ball double, "
    "batting_team string, bowling_team string, striker string, non_striker string, bowler string, "
    "runs_off_bat bigint, extras bigint, wides double, legbyes double, byes double, noballs double, "
    "wicket_type string, player_dismissed string, recorded_at timestamp"
)
RAW_MATCHES = (
    "season string, team1 string, team2 string, date string, match_number bigint, venue string, city string, "
    "toss_winner string, toss_decision string, player_of_match string, umpire1 string, umpire2 string, "
    "reserve_umpire string, match_referee string, winner string, winner_runs bigint, winner_wickets bigint, match_type string"
)
RAW_STANDINGS = (
    "ranking bigint, team string, matches bigint, won bigint, lost bigint, tie bigint, no_results bigint, "
    "points bigint, net_run_rate double, runs_for string, runs_against string"
)
RAW_STADIUMS = "pos bigint, venue string, city string, state string, country string"


def delivery(match_id, innings, ball, bat, bowl, striker, non_striker, bowler, runs, extras,
             wides=None, noballs=None, byes=None, wicket="", dismissed=""):
    return (match_id, "2023/24", "2023-10-05", "Ground A", innings, ball, bat, bowl, striker, non_striker, bowler,
            runs, extras, wides, None, byes, noballs, wicket, dismissed, None)


def match(number, team1, team2, venue="Ground A", referee="R1", winner=None):
    return ("2023/24", team1, team2, "05/10/23", number, venue, "City", team1, "bat", None, "U1", "U2", "U3",
            referee, winner, None, None, "Group")


def standing(ranking, team):
    return (ranking, team, 9, 5, 4, 0, 0, 10, 0.5, "1000/180.0", "990/180.0")


@pytest.fixture
def worked(spark):
    """One match between Alpha (ranked 1) and Beta (ranked 2), plus an orphan delivery of match 99."""
    deliveries = spark.createDataFrame([
        delivery(1, 1, 0.1, "Alpha", "Beta", "Ann", "Abe", "Bo", 4, 0),
        delivery(1, 1, 0.2, "Alpha", "Beta", "Ann", "Abe", "Bo", 0, 1, wides=1.0),
        delivery(1, 1, 0.3, "Alpha", "Beta", "Ann", "Abe", "Bo", 6, 0),
        delivery(1, 1, 0.4, "Alpha", "Beta", "Ann", "Abe", "Bo", 0, 0, wicket="caught", dismissed="Ann"),
        delivery(1, 1, 0.5, "Alpha", "Beta", "Al", "Abe", "Bo", 1, 0, wicket="run out", dismissed="Abe"),
        delivery(1, 1, 1.1, "Alpha", "Beta", "Al", "Ava", "Bea", 0, 4, byes=4.0),
        delivery(1, 2, 0.1, "Beta", "Alpha", "Bo", "Ben", "Al", 2, 1, noballs=1.0),
        delivery(1, 2, 0.2, "Beta", "Alpha", "Bo", "Ben", "Al", 0, 0, wicket="bowled", dismissed="Bo"),
        delivery(99, 1, 0.1, "Alpha", "Beta", "Ann", "Abe", "Bea", 1, 0),
    ], RAW_DELIVERIES)
    matches = spark.createDataFrame([match(1, "Alpha", "Beta")], RAW_MATCHES)
    standings = spark.createDataFrame([standing(1, "Alpha"), standing(2, "Beta")], RAW_STANDINGS)
    stadiums = spark.createDataFrame([(0, "Ground A", "City", "Maharashtra", "India")], RAW_STADIUMS)
    return RawTables(deliveries, matches, standings, stadiums)


def test_hand_worked_players(worked):
    got = [tuple(r) for r in Warehouse(worked).players.orderBy("player_id").collect()]
    assert got == [("Abe", "Alpha", 1), ("Al", "Alpha", 2), ("Ann", "Alpha", 3), ("Ava", "Alpha", 4),
                   ("Bea", "Beta", 5), ("Ben", "Beta", 6), ("Bo", "Beta", 7)]


def test_hand_worked_player_stats(worked):
    got = sorted(tuple(r) for r in Warehouse(worked).player_stats.collect())
    assert got == sorted([
        ("S2023-1-M1", 2, "All-rounder", 1, 2, 0, 0, 2, 1, 2, 1, 50.0, 6.0),
        ("S2023-1-M1", 3, "Batsman", 10, 4, 1, 1, 0, 0, 0, 0, 250.0, 0.0),
        ("S2023-1-M1", 5, "Bowler", 0, 0, 0, 0, 1, 4, 0, 0, 0.0, 0.0),
        ("S2023-1-M1", 7, "All-rounder", 2, 2, 0, 0, 5, 1, 11, 1, 100.0, 13.2),
        ("Unknown-99", 3, "Batsman", 1, 1, 0, 0, 0, 0, 0, 0, 100.0, 0.0),
        ("Unknown-99", 5, "Bowler", 0, 0, 0, 0, 1, 0, 1, 0, 0.0, 6.0),
    ])


def test_state_codes(spark):
    states = ["West Bengal", "Delhi", "New South Wales", "X", "", " Tamil  Nadu", " Delhi", "  Marrowa", "Keld"]
    df = spark.createDataFrame([(s,) for s in states], "state string")
    got = [r[0] for r in df.select(state_code(F.col("state"))).collect()]
    assert got == ["WB", "DE", "NSW", "X", "", "TN", " D", "  ", "KE"]


def test_venue_numbering(spark):
    rows = [(0, "V0", "C", "Maharashtra", None), (1, "V1", "C", "Manipur", "Avaland"), (2, "V2", None, None, None)]
    rows += [(10 + i, f"W{i}", "C", "Maharashtra", "Avaland") for i in range(100)]
    venues = {r["venue"]: r for r in wh.build_venues(spark.createDataFrame(rows, RAW_STADIUMS)).collect()}
    assert venues["V0"]["venue_id"] == "MA01" and venues["V1"]["venue_id"] == "MA02"
    assert venues["W97"]["venue_id"] == "MA100" and venues["W98"]["venue_id"] == "MA101"
    assert (venues["V2"]["venue_id"], venues["V2"]["city"], venues["V2"]["state"], venues["V2"]["country"]) == ("01", "", "", "India")
    assert venues["V0"]["country"] == "India"


def test_repeated_keys_and_fallback_keys(spark, worked):
    stadiums = spark.createDataFrame(
        [(0, "Ground A", "C", "Delhi", None), (1, "Ground A", "D", "Delhi", None)], RAW_STADIUMS
    )
    matches = spark.createDataFrame([
        match(1, "Alpha", "Beta"),
        match(1, "Beta", "Alpha"),
        match(2, "Gamma", "Alpha", venue="Nowhere", referee=""),
    ], RAW_MATCHES)
    standings = spark.createDataFrame([standing(1, "Alpha"), standing(None, "Beta")], RAW_STANDINGS)
    raw = RawTables(worked.deliveries, matches, standings, stadiums)
    w = Warehouse(raw)
    assert [r["venue_id"] for r in w.venues.orderBy("venue_id").collect()] == ["DE01", "DE02"]
    got = {(r["match_number"], r["team1"]): (r["season_id"], r["match_id"], r["venue_id"], r["match_referee"]) for r in w.matches.collect()}
    assert got[(1, "Alpha")] == ("S2023-1", "S2023-1-M1", "DE02", "R1")
    assert got[(1, "Beta")] == ("S2023-0", "S2023-0-M1", "DE02", "R1")
    assert got[(2, "Gamma")] == ("S2023-0", "S2023-0-M2", "UNK01", "N/A")
    assert {r["team"]: r["season_id"] for r in w.points_table.collect()} == {"Alpha": "S2023-1", "Beta": None}
    keys = {r["match_id"] for r in w.deliveries.collect()}
    assert keys == {"S2023-1-M1", "Unknown-99"}
    assert w.deliveries.count() == raw.deliveries.count()


def test_null_match_keys_never_pair(spark, worked):
    extra = spark.createDataFrame([
        delivery(None, 1, 0.1, "Alpha", "Beta", "Al", "Abe", "Al", 3, 0),
    ], RAW_DELIVERIES)
    raw = RawTables(worked.deliveries.unionByName(extra), worked.matches, worked.standings, worked.stadiums)
    rows = [r for r in Warehouse(raw).player_stats.collect() if r["match_id"] is None]
    assert sorted((r["role"], r["runs_scored"], r["balls_faced"], r["balls_bowled"], r["runs_given"]) for r in rows) == [
        ("Batsman", 3, 0, 0, 0), ("Bowler", 0, 0, 0, 3)
    ]


def test_namesakes_keep_the_smallest_team_and_binary_order(spark, worked):
    extra = spark.createDataFrame([
        delivery(1, 1, 2.1, "Alpha", "Beta", "AU x", "Ab x", "Bo", 0, 0),
        delivery(1, 2, 2.1, "Beta", "Alpha", "Ann", "Ben", "Al", 0, 0),
    ], RAW_DELIVERIES)
    raw = RawTables(worked.deliveries.unionByName(extra), worked.matches, worked.standings, worked.stadiums)
    players = {r["player_name"]: (r["team"], r["player_id"]) for r in Warehouse(raw).players.collect()}
    assert players["Ann"][0] == "Alpha"
    assert players["AU x"][1] < players["Ab x"][1]
    assert sorted(p[1] for p in players.values()) == list(range(1, len(players) + 1))


def test_dense_ids_do_not_depend_on_partitioning(spark):
    names = spark.createDataFrame([(f"n{i % 97:03d}-{i}",) for i in range(500)], "name string")
    expected = spark_rows(dense_ids(names.coalesce(1), ["name"], "id", buckets=1))
    for parts, buckets in ((3, 4), (11, 7), (1, 16)):
        assert spark_rows(dense_ids(names.repartition(parts), ["name"], "id", buckets=buckets)) == expected


def test_rates_round_half_up_in_written_order(spark):
    df = spark.createDataFrame([(23, 160, 9, 80), (17, 80, 17, 80)], "r long, b long, g long, o long")
    got = df.select(strike_rate(F.col("r"), F.col("b")), economy_rate(F.col("g"), F.col("o"))).collect()
    assert [tuple(r) for r in got] == [(14.37, 0.67), (21.25, 1.28)]
    zero = spark.createDataFrame([(5, 0)], "r long, b long").select(strike_rate(F.col("r"), F.col("b"))).first()[0]
    assert zero == 0.0


def test_text_inputs_with_bad_numbers(spark, scratch_dir):
    # a made-up header row with a non-numeric match number
    path = os.path.join(scratch_dir, "matches.csv")
    with open(path, "w") as f:
        f.write("season,team1,team2,date,match_number,venue,city,toss_winner,toss_decision,player_of_match,"
                "umpire1,umpire2,reserve_umpire,match_referee,winner,winner_runs,winner_wickets,match_type\n")
        f.write("2023/24,A,B,05/10/23,x,G,C,A,bat,P,U1,U2,,R,A,12,,Group\n")
    typed = wh.typed_matches(read_csv_text(spark, path, keep_exact=False)).first()
    assert typed["match_number"] is None and typed["winner_runs"] == 12 and typed["winner_wickets"] is None


def test_json_array_keeps_positions(spark, scratch_dir):
    records = [{"venue": f"V{i}", "city": "C", "state": "Delhi", "country": "India"} for i in range(5)]
    good = os.path.join(scratch_dir, "stadiums.json")
    with open(good, "w") as f:
        json.dump(records, f, indent=2)
    assert [(r["pos"], r["venue"]) for r in read_json_array(spark, good).orderBy("pos").collect()] == [(i, f"V{i}") for i in range(5)]
    for text in ("[]", "{not json"):
        bad = os.path.join(scratch_dir, f"bad{len(text)}.json")
        with open(bad, "w") as f:
            f.write(text)
        assert read_json_array(spark, bad).count() == 0


def test_zero_row_inputs_give_zero_row_tables(spark, worked):
    raw = RawTables(worked.deliveries.limit(0), worked.matches.limit(0), worked.standings.limit(0), worked.stadiums.limit(0))
    w = Warehouse(raw)
    for name, columns in (("venues", schemas.VENUES_COLUMNS), ("points_table", schemas.POINTS_COLUMNS),
                          ("matches", schemas.MATCHES_COLUMNS), ("deliveries", schemas.DELIVERIES_COLUMNS),
                          ("players", schemas.PLAYERS_COLUMNS), ("player_stats", schemas.PLAYER_STATS_COLUMNS)):
        df = getattr(w, name)
        assert df.columns == columns and df.count() == 0, name


def test_trailing_mean_equals_the_window_under_skew(spark):
    from pyspark.sql import Window

    from crease.operators.windows import trailing_mean

    # one made-up key holds most rows; several parts split it
    rows = [("hot", i, i % 17) for i in range(400)] + [(f"k{i % 7}", i, i % 5) for i in range(60)] + [(None, 1, 3), (None, 2, 4)]
    df = spark.createDataFrame(rows, "k string, t int, v long")
    expected = df.withColumn(
        "m", F.avg("v").over(Window.partitionBy("k").orderBy("t").rowsBetween(-4, 0))
    )
    for parts in (1, 5, 13):
        got = trailing_mean(df, "k", ["t"], "v", 5, "m", parts=parts)
        assert spark_rows(got) == spark_rows(expected)


def test_catalog_tables_are_read_by_name(spark, small_root):
    from crease.sources.raw import read_table

    spark.sql("CREATE DATABASE IF NOT EXISTS landing")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS landing.matches_raw USING parquet LOCATION '{os.path.join(small_root, 'matches_raw.parquet')}'"
    )
    typed = wh.typed_matches(read_table(spark, "landing", "matches_raw"))
    assert typed.columns == [t for t, _, _ in schemas.MATCHES_MAPPING]
    assert typed.count() == spark.read.parquet(os.path.join(small_root, "matches_raw.parquet")).count()


def test_repartitioning_the_input_changes_nothing(spark, odd_root):
    raw = RawTables.from_parquet(spark, odd_root)
    one = Warehouse(RawTables(raw.deliveries.coalesce(1), raw.matches, raw.standings, raw.stadiums))
    many = Warehouse(RawTables(raw.deliveries.repartition(7), raw.matches.repartition(3), raw.standings, raw.stadiums))
    for name in ("players", "deliveries", "player_stats"):
        assert spark_rows(getattr(one, name)) == spark_rows(getattr(many, name)), name
    ids = sorted(r["player_id"] for r in many.players.collect())
    assert ids == list(range(1, len(ids) + 1))
