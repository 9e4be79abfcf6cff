"""Streaming jobs: final results against SQL, resends across files, and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from crease.plans import incremental
from crease.plans import warehouse as wh
from crease.plans.warehouse import RawTables
from crease.streaming import arrival, deliveries, feeds, player_stats, scoreboard


def test_scoreboard_matches_sql(spark, odd_root):
    assert_same(scoreboard.run_live_innings_scoreboard(spark, odd_root), odd_root, scoreboard.LIVE_INNINGS_SCOREBOARD_SQL)


def test_clean_deliveries_stream_matches_sql(spark, odd_root):
    assert_same(deliveries.run_streaming_clean_deliveries(spark, odd_root), odd_root, wh.DEDUPED_DELIVERIES_SQL)


def test_player_stats_stream_matches_sql(spark, odd_root):
    assert_same(player_stats.run_streaming_player_stats(spark, odd_root), odd_root, wh.DEDUPED_PLAYER_STATS_SQL)


def test_arrival_trigger_matches_sql(spark, odd_root, small_root):
    for root in (odd_root, small_root):
        assert_same(arrival.run_streaming_arrival_trigger(spark, root), root, arrival.STREAMING_ARRIVAL_TRIGGER_SQL)


def test_upsert_by_day_equals_full_rebuild(spark, odd_root):
    assert_same(incremental.run_upsert_player_stats(spark, odd_root), odd_root, wh.PLAYER_STATS_SQL)


def _split_feed(spark, root, folder, parts=3):
    """The raw deliveries written as several files, the last one resending rows of the first."""
    raw = spark.read.parquet(os.path.join(root, "deliveries_raw.parquet"))
    part = F.pmod(F.xxhash64("match_id"), F.lit(parts))
    for i in range(parts):
        raw.filter(part == i).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    raw.filter(part == 0).limit(50).coalesce(1).write.parquet(os.path.join(folder, f"part{parts}"))
    return raw


def _staged(folder):
    """Move the split files into one watched folder, one file per feed step."""
    watched = os.path.join(folder, "feed")
    os.makedirs(watched)
    steps = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part"):
            src = os.path.join(folder, name)
            files = [f for f in os.listdir(src) if f.endswith(".parquet")]
            steps.append((os.path.join(src, files[0]), os.path.join(watched, f"{name}.parquet")))
    return watched, steps


def test_streams_survive_restarts_and_resends(spark, small_root, scratch_dir):
    raw = _split_feed(spark, small_root, scratch_dir)
    watched, steps = _staged(scratch_dir)
    static = RawTables.from_parquet(spark, small_root)
    store = incremental.MatchStatsStore(os.path.join(scratch_dir, "store"), static)
    board_out, board_ckpt = os.path.join(scratch_dir, "board"), os.path.join(scratch_dir, "board-ckpt")
    clean_out, clean_ckpt = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "clean-ckpt")
    stats_ckpt = os.path.join(scratch_dir, "stats-ckpt")
    match_ids = wh.Warehouse(static).match_ids
    # each step adds a file and restarts every job from its checkpoint
    for src, dst in steps:
        os.link(src, dst)
        scoreboard.start_scoreboard(feeds.parquet_stream(spark, watched), board_out, board_ckpt)
        deliveries.start_clean_deliveries(feeds.parquet_stream(spark, watched), match_ids, clean_out, clean_ckpt)
        player_stats.start_player_stats(feeds.parquet_stream(spark, watched), store, stats_ckpt)
    whole = scoreboard.innings_scoreboard(raw)
    assert spark_rows(scoreboard.read_scoreboard(spark, board_out)) == spark_rows(whole)
    expected = wh.build_deliveries(raw.distinct(), match_ids)
    assert spark_rows(spark.read.parquet(clean_out)) == spark_rows(expected)
    dedup = RawTables(raw.distinct(), static.matches, static.standings, static.stadiums)
    assert spark_rows(store.player_stats()) == spark_rows(wh.Warehouse(dedup).player_stats)


def test_store_batches_are_idempotent(spark, small_root, scratch_dir):
    static = RawTables.from_parquet(spark, small_root)
    raw = static.deliveries.withColumn("_day", incremental.utc_day())
    days = sorted(r["_day"] for r in raw.select("_day").distinct().collect())[:3]
    store = incremental.MatchStatsStore(os.path.join(scratch_dir, "store"), static)
    for day in days + days[:1]:
        store.apply(day, raw.filter(F.col("_day") == day).drop("_day"))
    seen = raw.filter(F.col("_day").isin(days)).drop("_day")
    expected = wh.Warehouse(RawTables(seen, static.matches, static.standings, static.stadiums)).player_stats
    assert spark_rows(store.player_stats()) == spark_rows(expected)


def test_no_deliveries_give_no_player_stats(spark, small_root, scratch_dir):
    static = RawTables.from_parquet(spark, small_root)
    store = incremental.MatchStatsStore(os.path.join(scratch_dir, "store"), static)
    assert incremental.upsert_by_day(store, static.deliveries.limit(0)).count() == 0


def test_arrival_fires_once_per_batch(spark, scratch_dir):
    # a made-up landing listing: batch b1 completes with its fourth file, b2 never does
    rows = [
        ("raw/b1/points_table.csv", "raw/b1/", "2024-01-01 10:00:00"),
        ("raw/b1/matches.csv", "raw/b1/", "2024-01-01 10:05:00"),
        ("raw/b2/matches.csv", "raw/b2/", "2024-01-01 11:00:00"),
        ("raw/b1/deliveries.csv", "raw/b1/", "2024-01-01 10:07:00"),
        ("raw/b1/_SUCCESS", "raw/b1/", "2024-01-01 12:00:00"),
        ("raw/b1/stadiums.json", "raw/b1/", "2024-01-01 10:09:00"),
        ("raw/b1/old/stadiums.json", "raw/b1/", "2024-01-01 13:00:00"),
        ("raw/b2/Deliveries.csv", "raw/b2/", "2024-01-01 11:01:00"),
    ]
    watched = os.path.join(scratch_dir, "listing")
    fired = []
    out, ckpt = os.path.join(scratch_dir, "fired"), os.path.join(scratch_dir, "ckpt")
    for i, (key, prefix, ts) in enumerate(rows):
        spark.createDataFrame([(key, prefix, 1, ts)], "object_key string, prefix string, size_bytes bigint, modified_at string") \
            .withColumn("modified_at", F.to_timestamp("modified_at")).coalesce(1) \
            .write.parquet(os.path.join(watched, f"step={i:02d}"))
        flat = feeds.parquet_stream(spark, watched)
        arrival.start_arrival_trigger(flat, out, ckpt, on_complete=fired.append)
    assert fired == ["raw/b1/"]
    result = [(r["prefix"], str(r["completed_at"])) for r in arrival.read_fired(spark, out).collect()]
    assert result == [("raw/b1/", "2024-01-01 10:09:00")]


def test_streams_keep_no_state_of_resent_rows(spark, small_root, scratch_dir):
    """What came before is a Parquet table; only the scores of innings are kept as state."""
    static = RawTables.from_parquet(spark, small_root)
    feed = os.path.join(small_root, "deliveries_raw.parquet")
    board, clean, stats = (os.path.join(scratch_dir, name) for name in ("board", "clean", "stats"))
    scoreboard.start_scoreboard(feeds.parquet_stream(spark, feed), f"{board}-out", board)
    deliveries.start_clean_deliveries(feeds.parquet_stream(spark, feed), wh.Warehouse(static).match_ids, f"{clean}-out", clean)
    player_stats.start_player_stats(feeds.parquet_stream(spark, feed), incremental.MatchStatsStore(f"{stats}-out", static), stats)
    operators = [r["operatorName"] for r in spark.read.format("state-metadata").load(board).collect()]
    assert set(operators) == {"stateStoreSave"}
    assert not os.path.exists(f"{clean}/state") and not os.path.exists(f"{stats}/state")
