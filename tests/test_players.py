"""Players over time and across spellings, restated figures, the compacted store and the chase model."""

import math
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from crease.plans import chase, incremental, players
from crease.plans import warehouse as wh
from crease.plans.warehouse import RawTables


@pytest.mark.parametrize("run,sql", [
    (players.run_player_team_history, players.PLAYER_TEAM_HISTORY_SQL),
    (players.run_player_name_master, players.PLAYER_NAME_MASTER_SQL),
    (players.run_restated_player_figures, players.RESTATED_PLAYER_FIGURES_SQL),
    (incremental.run_player_stats_compaction, wh.PLAYER_STATS_SQL),
], ids=["team_history", "name_master", "restated_figures", "compaction"])
def test_matches_sql(spark, small_root, odd_root, run, sql):
    for root in (small_root, odd_root):
        assert_same(run(spark, root), root, sql)


_SIDES = "start_date string, striker string, non_striker string, bowler string, batting_team string, bowling_team string"


def test_team_history_by_hand(spark):
    rows = [
        ("2024-01-01", "Ann", None, "Bob", "X", "Y"), ("05/02/2024", "Ann", None, "Bob", "X", "Z"), ("2024-02-05", "Ann", None, None, "W", "Z"),
        ("2024-03-01", None, "Ann", None, "X", "Z"), ("2024-03-01", None, "Ann", None, "X", "Z"), ("2024-02-30", "Ann", None, None, "Q", "Q"),
        ("31/12/2023", None, None, "Ann", "Q", "X"), ("1/2/2024", "Ann", None, None, "Q", "Q"), (None, "Ann", None, None, "Q", "Q"),
    ]
    found = players.player_team_history(spark.createDataFrame(rows, _SIDES)).collect()
    assert sorted((r[0], str(r[2]), r[1], str(r[3]), r[4]) for r in found) == [
        ("Ann", "2023-12-31", "X", "2024-01-01", False), ("Ann", "2024-02-05", "W", "2024-02-05", False),
        ("Ann", "2024-02-05", "X", "2024-03-01", True),
        ("Bob", "2024-01-01", "Y", "2024-01-01", False), ("Bob", "2024-02-05", "Z", "2024-02-05", True),
    ]


def test_name_master_by_hand(spark):
    # made-up spellings: other case, composed and decomposed accents, wide and repeated spaces
    names = ["José Ruiz", "José Ruiz", "josé  ruiz ", "JOSÉ　RUIZ", "Jose Ruiz", "  ", "", None, "b", "B", "x\x1cy", "x y"]
    rows = [("2024-01-01", name, None, None, "X", "Y") for name in names]
    found = {r[0]: (r[1], r[2]) for r in players.player_name_master(spark.createDataFrame(rows, _SIDES)).collect()}
    assert found == {
        "José Ruiz": ("José Ruiz", 2), "josé  ruiz ": ("José Ruiz", 1), "JOSÉ　RUIZ": ("José Ruiz", 1), "Jose Ruiz": ("Jose Ruiz", 1),
        "b": ("B", 1), "B": ("B", 1), "x\x1cy": ("x\x1cy", 1), "x y": ("x y", 1),
    }


def test_compaction_keeps_rows_and_takes_later_batches(spark, odd_root, scratch_dir):
    raw = RawTables.from_parquet(spark, odd_root)
    part = F.pmod(F.xxhash64("match_id", "ball"), F.lit(3))
    batches = [raw.deliveries.filter(part == i) for i in range(3)]
    store = incremental.MatchStatsStore(os.path.join(scratch_dir, "store"), raw)
    for seq in (0, 1):
        store.apply(seq, batches[seq])
    before = spark_rows(store.player_stats())
    once = store.compact(os.path.join(scratch_dir, "once"))
    assert spark_rows(once.player_stats()) == before
    once.apply(1, batches[1])
    twice = once.compact(os.path.join(scratch_dir, "twice"))
    assert spark_rows(twice.player_stats()) == before == spark_rows(store.player_stats())
    whole = spark_rows(wh.Warehouse(raw).player_stats)
    for _ in range(2):
        twice.apply(2, batches[2])
        twice.apply(0, batches[0])
        assert spark_rows(twice.player_stats()) == whole
    again = twice.compact(os.path.join(scratch_dir, "again"))
    assert spark_rows(again.player_stats()) == whole
    # a compaction that stopped before its snapshot was committed
    os.remove(os.path.join(scratch_dir, "once", "snapshot", "_SUCCESS"))
    with pytest.raises(incremental.UnfinishedSnapshot):
        once.player_stats()
    with pytest.raises(incremental.UnfinishedSnapshot):
        once.apply(2, batches[2])


def test_empty_store_compacts(spark, small_root, scratch_dir):
    store = incremental.MatchStatsStore(os.path.join(scratch_dir, "store"), RawTables.from_parquet(spark, small_root))
    assert store.compact(os.path.join(scratch_dir, "compacted")).player_stats().count() == 0


def test_chase_states_match_sql(spark, small_root, odd_root):
    for root in (small_root, odd_root):
        states = chase.chase_states(spark.read.parquet(os.path.join(root, "deliveries_raw.parquet")))
        assert_same(states, root, chase.CHASE_STATES_SQL)


def test_chase_model_beats_the_mean(spark, data_dir):
    states = chase.chase_states(spark.read.parquet(os.path.join(data_dir, "sf0.01", "deliveries_raw.parquet"))).persist()
    won = {(r["match_id"], r["over"]): r["won"] for r in states.collect()}
    scored = chase.chase_win_probability(states).collect()
    assert {(r["match_id"], r["over"]) for r in scored} == {key for key in won if key[0] % 5 == 0}
    training = [y for (match, _), y in won.items() if match % 5]
    mean = sum(training) / len(training)

    def loss(pairs):
        return sum(-math.log(max(p if y else 1 - p, 1e-6)) for p, y in pairs) / len(scored)

    labels = [won[r["match_id"], r["over"]] for r in scored]
    assert loss(zip([r["p_win"] for r in scored], labels)) <= 0.85 * loss((mean, y) for y in labels)
    states.unpersist()
    assert chase.chase_win_probability(states.filter("match_id % 5 = 0")).select("p_win").distinct().collect() == [(0.5,)]
