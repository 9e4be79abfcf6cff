"""Declared column mappings and output layouts of the warehouse tables.

A mapping entry is ``(target, spark_type, source_names)``. Sources are matched
by name ignoring case (and treating spaces like underscores), so the same
mapping serves the catalog/parquet copy of an input and its CSV landing file,
whose headers differ in case, spacing and naming.
"""

from __future__ import annotations

# Raw deliveries feed -> typed deliveries (nineteen mapped columns).
DELIVERIES_MAPPING = [
    ("match_id", "int", ("match_id",)),
    ("season", "string", ("season",)),
    ("start_date", "date", ("start_date",)),
    ("venue", "string", ("venue",)),
    ("innings", "int", ("innings",)),
    ("ball", "float", ("ball",)),
    ("batting_team", "string", ("batting_team",)),
    ("bowling_team", "string", ("bowling_team",)),
    ("striker", "string", ("striker",)),
    ("non_striker", "string", ("non_striker",)),
    ("bowler", "string", ("bowler",)),
    ("runs_off_bat", "int", ("runs_off_bat",)),
    ("extras", "int", ("extras",)),
    ("wides", "double", ("wides",)),
    ("legbyes", "double", ("legbyes",)),
    ("byes", "double", ("byes",)),
    ("noballs", "double", ("noballs",)),
    ("wicket_type", "string", ("wicket_type",)),
    ("player_dismissed", "string", ("player_dismissed",)),
]

# Raw match headers -> typed matches, in the mapping's order (not the file's).
MATCHES_MAPPING = [
    ("season", "string", ("season",)),
    ("team1", "string", ("team1",)),
    ("team2", "string", ("team2",)),
    ("date", "string", ("date",)),
    ("match_number", "int", ("match_number",)),
    ("venue", "string", ("venue",)),
    ("city", "string", ("city",)),
    ("toss_winner", "string", ("toss_winner",)),
    ("toss_decision", "string", ("toss_decision",)),
    ("player_of_match", "string", ("player_of_match",)),
    ("umpire1", "string", ("umpire1",)),
    ("umpire2", "string", ("umpire2",)),
    ("reserve_umpire", "string", ("reserve_umpire",)),
    ("match_referee", "string", ("match_referee",)),
    ("winner", "string", ("winner",)),
    ("winner_wickets", "int", ("winner_wickets",)),
    ("match_type", "string", ("match_type",)),
    ("winner_runs", "int", ("winner_runs",)),
]

# Raw points table -> typed standings; the score columns take warehouse names.
STANDINGS_MAPPING = [
    ("ranking", "int", ("ranking",)),
    ("team", "string", ("team",)),
    ("matches", "int", ("matches",)),
    ("won", "int", ("won",)),
    ("lost", "int", ("lost",)),
    ("tie", "int", ("tie",)),
    ("no_results", "int", ("no_results",)),
    ("points", "int", ("points",)),
    ("net_run_rate", "float", ("net_run_rate",)),
    ("for", "string", ("for", "runs_for")),
    ("against", "string", ("against", "runs_against")),
]

# Stadium records; pos is the record's position in the source array.
STADIUMS_MAPPING = [
    ("pos", "bigint", ("pos",)),
    ("venue", "string", ("venue",)),
    ("city", "string", ("city",)),
    ("state", "string", ("state",)),
    ("country", "string", ("country",)),
]

STADIUM_JSON_SCHEMA = "array<struct<venue:string,city:string,state:string,country:string>>"

# Output column order of the six warehouse tables.
VENUES_COLUMNS = ["venue_id", "venue", "city", "state", "country"]
POINTS_COLUMNS = [
    "ranking", "team", "matches", "won", "lost", "tie", "no_results", "points",
    "net_run_rate", "for", "against", "season", "season_id",
]
MATCHES_COLUMNS = [
    "season_id", "match_number", "match_id", "team1", "team2", "date", "venue_id",
    "toss_winner", "toss_decision", "player_of_match", "umpire1", "umpire2",
    "reserve_umpire", "match_referee", "winner", "winner_wickets", "match_type",
    "winner_runs",
]
DELIVERIES_COLUMNS = [
    "match_id", "innings", "ball", "batting_team", "bowling_team", "striker",
    "non_striker", "bowler", "runs_off_bat", "extras", "wides", "legbyes", "byes",
    "noballs", "wicket_type", "player_dismissed",
]
PLAYERS_COLUMNS = ["player_name", "team", "player_id"]
PLAYER_STATS_COLUMNS = [
    "match_id", "player_id", "role", "runs_scored", "balls_faced", "fours", "sixes",
    "balls_bowled", "extras", "runs_given", "wickets", "strike_rate", "economy_rate",
]

# Spark types of the columns that are not text, used when a table is read
# back from CSV, where every value arrives as a string.
DELIVERIES_TYPES = {
    "innings": "int", "ball": "float", "runs_off_bat": "int", "extras": "int",
    "wides": "double", "legbyes": "double", "byes": "double", "noballs": "double",
}
PLAYERS_TYPES = {"player_id": "int"}

# The raw deliveries columns, in feed order; recorded_at is not mapped.
RAW_DELIVERIES_COLUMNS = [
    "match_id", "season", "start_date", "venue", "innings", "ball", "batting_team",
    "bowling_team", "striker", "non_striker", "bowler", "runs_off_bat", "extras",
    "wides", "legbyes", "byes", "noballs", "wicket_type", "player_dismissed",
    "recorded_at",
]
