"""Landed raw files: what a folder holds, which builds finished, and the build that starts from files."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from crease.plans import landing
from crease.plans.warehouse import RawTables, Warehouse
from crease.sources.raw import escape_text, landed_csv_options, read_csv_text, unescape_text


def _write(root, path, text):
    os.makedirs(os.path.dirname(os.path.join(root, path)), exist_ok=True)
    with open(os.path.join(root, path), "w", encoding="utf-8", newline="") as f:
        f.write(text)


# Made-up landing files: names with a line break, quotes, a comma, a backslash and outer spaces.
DELIVERIES = (
    "match_id,innings,ball,batting_team,bowling_team,striker,non_striker,bowler,runs_off_bat,extras,wides,legbyes,byes,noballs,wicket_type,player_dismissed\n"
    '1,1,0.1,A,B,"Two\nLines", padded ,"say ""hi"", you",4,0,,,,,,\n'
    '1,1,0.2,A,B,"Two\nLines", padded ,"say ""hi"", you",1,0,,,,,,\n'
    '1,1,0.3,A,B, padded ,"Two\nLines",back\\slash,6,1,1,,,,bowled, padded \n'
    "1,1,0.4,A,B,,x,\\N,2,0,,,,,,\n"
)
MATCHES = "Season,MATCH_NUMBER,team1,team2,venue\n2023/24,1,A,B,Oval\n"
STANDINGS = "Ranking,Team,Matches,Won,Lost,Tie,No Results,Points,Net Run Rate,For,Against\n3,A,1,1,0,,,2,0.5,10/1,9/1\n"
STADIUMS = '[\n {"venue": "Oval", "city": "X", "state": "Tamil Nadu"},\n {"venue": "Park", "city": "Y", "state": "Tamil Nadu"}\n]'


def _land(root):
    for name, text in {"deliveries.csv": DELIVERIES, "matches.csv": MATCHES, "points_table.csv": STANDINGS, "stadiums.json": STADIUMS}.items():
        _write(root, name, text)


@pytest.mark.parametrize("mark", ["\n", "\r", "\r\n"], ids=["lf", "cr", "crlf"])
def test_a_csv_value_may_hold_any_line_break(spark, scratch_dir, mark):
    _write(scratch_dir, "a.csv", f'x,y\n1,"one{mark}two"\n2,three\n')
    _write(scratch_dir, "plain.csv", 'x,y\n1,"said ""so"""\n')
    path = os.path.join(scratch_dir, "a.csv")
    assert landed_csv_options(spark, path)["multiLine"] == "true"
    assert landed_csv_options(spark, os.path.join(scratch_dir, "plain.csv"))["multiLine"] == "false"
    assert {tuple(r) for r in read_csv_text(spark, path, keep_exact=False).collect()} == {("1", f"one{mark}two"), ("2", "three")}


def test_only_texts_that_hold_a_mark_are_rewritten(spark):
    """Made-up texts with backslashes and line breaks; all others are passed on as they are."""
    df = spark.createDataFrame([("a\\b\n\r\\n",), ("plain",), ("",), (None,)], "name string")
    escaped = escape_text(df)
    assert [r["name"] for r in escaped.collect()] == ["a\\\\b\\n\\r\\\\n", "plain", "", None]
    assert spark_rows(unescape_text(escaped)) == spark_rows(df)
    plan = escaped._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("CASE WHEN") < plan.index("Contains(name") < plan.index("replace(") < plan.index("ELSE name")


def test_build_status_matches_sql(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        assert_same(landing.run_landing_batch_build_status(spark, root), root, landing.LANDING_BATCH_BUILD_STATUS_SQL)
