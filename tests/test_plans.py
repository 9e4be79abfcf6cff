"""Physical-plan properties the warehouse relies on at scale."""

import contextlib
import io
import re

import pytest

from crease.plans import batting, lookups, quality, teams
from crease.plans.warehouse import Warehouse


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def w(spark, small_root):
    return Warehouse.from_parquet(spark, small_root)


def _scans_of(plan: str, table: str) -> int:
    return len(re.findall(rf"Scan parquet.*?Location: InMemoryFileIndex \[[^\]]*{table}", plan, flags=re.S))


@pytest.mark.parametrize("name", ["deliveries", "players", "player_stats", "matches", "venues"])
def test_no_python_in_warehouse_plans(w, name):
    plan = plan_text(getattr(w, name))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_fact_reads_deliveries_once_and_shuffles_once(w):
    plan = plan_text(w.player_stats)
    assert plan.count("deliveries_raw.parquet") == 1
    shuffled = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan, flags=re.M)
    # one shuffle of delivery-derived rows; the others build the small lookups
    # (match headers by match_number, stored player names by bucket)
    delivery_side = [cols for cols in shuffled if "match_id" in cols and "player_name" in cols]
    assert len(delivery_side) == 1
    assert all(cols in delivery_side or "match_number" in cols or "_bucket" in cols for cols in shuffled)
    assert "SortMergeJoin" not in plan
    assert len(re.findall(r"^\(\d+\) BroadcastHashJoin", plan, flags=re.M)) >= 2


def test_lookups_joined_to_deliveries_are_broadcast(w):
    plan = plan_text(w.deliveries)
    assert "BroadcastHashJoin" in plan and "SinglePartition" not in plan


def test_scans_read_only_needed_columns(w):
    plan = plan_text(lookups.player_appearances(w.raw.deliveries))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(field.split(":")[0] for field in schema.split(",")) == [
        "batting_team", "bowler", "bowling_team", "non_striker", "striker"
    ]


def test_filters_reach_the_scan(spark, small_root):
    plan = plan_text(quality.run_late_deliveries(spark, small_root))
    assert re.search(r"PushedFilters: \[IsNotNull\(match_id\)", plan)


def test_player_ids_avoid_a_single_partition_over_the_names(w):
    plan = plan_text(w.players)
    # the only single-partition step numbers the bucket sizes, one row per bucket
    for match in re.finditer(r"Exchange \(\d+\)\nInput \[\d+\]: \[([^\]]*)\]\nArguments: SinglePartition", plan):
        assert "player_name" not in match.group(1)


def test_top_k_does_not_sort_everything(w):
    plan = plan_text(batting.top_run_scorers(w))
    assert "TakeOrderedAndProject" in plan


def test_distinct_match_counts_use_no_expand(w):
    assert "Expand" not in plan_text(teams.team_results(w))
