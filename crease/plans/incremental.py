"""player_stats kept current as delivery batches arrive.

Every figure of player_stats is a sum or a count, and the role only records
whether a player batted or bowled, so a match's figures over all deliveries
received so far are the merge of per-batch partial figures. The store keeps,
on shared storage:

* ``figures/seq=N``: batch N's partial figures per (match_id, player_name, team),
  with batted/bowled flags. Non-strikers are in it without figures, as they
  count as players too;
* ``snapshot`` and ``snapshot_batches``, in a compacted store only: the merged
  figures of many batches, and the numbers of these batches.

Applying a batch is one write of its own partition (dynamic partition
overwrite), so applying it again changes nothing, and a batch interrupted
mid-write is simply applied again: a write's output appears only when its
job commits. Reading merges the partials per match and player (map-side
combined, so a hot key is pre-aggregated before the shuffle) and numbers
players over every name received so far, exactly as a full rebuild would.

A NULL match key or name never pairs batting with bowling figures (as in
the full outer join of the batch build), so partial rows carry a ``side``
that keeps such rows apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease import schemas
from crease.functions.rates import economy_rate, player_role, strike_rate
from crease.operators.joins import bounded_broadcast
from crease.operators.keys import dense_ids
from crease.plans.jobs import table_complete
from crease.plans.warehouse import (
    DEFAULT_SEASON,
    RawTables,
    Warehouse,
    build_deliveries,
    figures_by_side,
    smallest_team,
)
from crease.sources.raw import read_parquet_table, try_read
from crease.sources.scratch import new_run_folder

_MEASURES = ["runs_scored", "balls_faced", "fours", "sixes", "balls_bowled", "extras", "runs_given", "wickets"]
# Declared, so that a store without any delivery reads as empty tables.
MERGED_SCHEMA = (
    "match_id string, player_name string, side string, "
    + ", ".join(f"{name} bigint" for name in _MEASURES)
    + ", batted boolean, bowled boolean, team string"
)
FIGURES_SCHEMA = MERGED_SCHEMA + ", seq bigint"


def utc_day(timestamp: str = "recorded_at"):
    """Days since 1970-01-01 of a timestamp in UTC, whatever the session time zone."""
    return F.floor(F.unix_seconds(F.col(timestamp)) / F.lit(86400)).cast("bigint")


def partial_figures(clean_deliveries: DataFrame) -> DataFrame:
    """Batting and bowling figures per (seq, match_id, player_name, side, team) of one or more batches."""
    return figures_by_side(clean_deliveries, by=("seq",), with_partners=True).select(
        "seq", "match_id", "player_name", "side",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in _MEASURES],
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in ("batted", "bowled")],
        "team",
    )


class UnfinishedSnapshot(RuntimeError):
    """Raised when a store's snapshot was never finished, so that its figures are incomplete."""


class MatchStatsStore:
    """Per-match player figures merged batch by batch into a store folder.

    ``static`` provides the match headers, standings and stadium records,
    complete from the start; its deliveries are not used.
    """

    def __init__(self, root: str, static: RawTables, season: str = DEFAULT_SEASON):
        self.root = root.rstrip("/")
        self.static = Warehouse(static, season=season)

    @property
    def spark(self) -> SparkSession:
        return self.static.spark

    def snapshot_batches(self) -> DataFrame | None:
        """The numbers (seq) of the batches folded into the snapshot; None for a store without one.

        They are written before the snapshot, whose commit marker therefore publishes both.
        """
        folded = try_read(self.spark.read.schema("seq bigint").parquet, f"{self.root}/snapshot_batches")
        if folded is not None and not table_complete(self.spark, f"{self.root}/snapshot"):
            raise UnfinishedSnapshot(f"the snapshot under {self.root} is incomplete; compact the old store again, into a new folder")
        return folded

    def _apply(self, deliveries_raw: DataFrame, seq) -> None:
        tagged = deliveries_raw.withColumn("seq", seq)
        folded = self.snapshot_batches()
        if folded is not None:
            tagged = tagged.join(folded, "seq", "left_anti")
        clean = build_deliveries(tagged, self.static.match_ids, keep=("seq",))
        # Range-partitioning on (seq, match_id) gives each task a contiguous run of
        # batches, so a write produces about one file per task and batch instead of one
        # per task for every batch, and a large batch still spreads over many tasks.
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        (
            partial_figures(clean).repartitionByRange(tasks, "seq", "match_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("seq")
            .parquet(f"{self.root}/figures")
        )

    def apply(self, seq: int, batch: DataFrame) -> None:
        """Merge one batch of raw deliveries as batch number ``seq``."""
        self._apply(batch.select(*schemas.RAW_DELIVERIES_COLUMNS), F.lit(int(seq)).cast("bigint"))

    def apply_by_day(self, deliveries_raw: DataFrame) -> None:
        """Apply every UTC calendar day of ``deliveries_raw`` as its own batch, in one job.

        Writes exactly the partitions that applying each day's rows with
        ``apply(day, rows)`` writes, but computes them all in one pass.
        """
        self._apply(deliveries_raw.select(*schemas.RAW_DELIVERIES_COLUMNS), utc_day())

    def _partials(self) -> DataFrame:
        """The snapshot, if there is one, and the figures of the batches after it."""
        later = try_read(self.spark.read.schema(FIGURES_SCHEMA).parquet, f"{self.root}/figures")
        if self.snapshot_batches() is None:
            return self.spark.createDataFrame([], FIGURES_SCHEMA) if later is None else later
        snapshot = self.spark.read.schema(MERGED_SCHEMA).parquet(f"{self.root}/snapshot")
        return snapshot if later is None else snapshot.unionByName(later.drop("seq"))

    def current_figures(self) -> DataFrame:
        """Merged figures per (match_id, player_name, side) over all applied batches, non-strikers included."""
        return self._partials().groupBy("match_id", "player_name", "side").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in _MEASURES],
            F.max("batted").alias("batted"),
            F.max("bowled").alias("bowled"),
            F.min("team").alias("team"),
        )

    def players(self) -> DataFrame:
        """The players dimension over every name received so far."""
        names = self._partials().filter(F.col("player_name").isNotNull())
        return dense_ids(smallest_team(names), ["player_name"], "player_id").select(*schemas.PLAYERS_COLUMNS)

    def compact(self, root: str) -> MatchStatsStore:
        """Fold every applied batch into one snapshot in the new store folder ``root``; returns that store.

        The new store gives the same player_stats from one merged row per match and player,
        however many batches it stands for, and takes later batches. Batches in the snapshot
        are known by number, so applying one again changes nothing. This store stays as it is.
        Apply no batch to it meanwhile. A compaction that stopped leaves a folder that the new
        store refuses to read; repeat it into another folder.
        """
        target = MatchStatsStore(root, self.static.raw, self.static.season)
        folded = self.snapshot_batches()
        later = try_read(self.spark.read.schema(FIGURES_SCHEMA).parquet, f"{self.root}/figures")
        batches = self.spark.createDataFrame([], "seq bigint") if later is None else later.select("seq").distinct()
        batches = batches if folded is None else batches.union(folded)
        batches.coalesce(1).write.parquet(f"{target.root}/snapshot_batches")
        self.current_figures().write.parquet(f"{target.root}/snapshot")
        return target

    def player_stats(self) -> DataFrame:
        """The player_stats fact as of the batches applied so far."""
        figures = self.current_figures().filter("batted OR bowled")
        ids = bounded_broadcast(self.players().select(F.col("player_name").alias("_name"), "player_id"))
        joined = figures.join(ids, figures["player_name"] == ids["_name"], "left")
        return joined.select(
            "match_id", "player_id",
            player_role(F.col("batted"), F.col("bowled")).alias("role"),
            *_MEASURES,
            strike_rate(F.col("runs_scored"), F.col("balls_faced")).alias("strike_rate"),
            economy_rate(F.col("runs_given"), F.col("balls_bowled")).alias("economy_rate"),
        )


def upsert_by_day(store: MatchStatsStore, deliveries_raw: DataFrame) -> DataFrame:
    """Merge raw deliveries into the store as one batch per UTC day, then read player_stats."""
    store.apply_by_day(deliveries_raw)
    return store.player_stats()


def run_upsert_player_stats(spark: SparkSession, root: str) -> DataFrame:
    raw = RawTables.from_parquet(spark, root)
    store = MatchStatsStore(new_run_folder(spark, "player-stats-store"), raw)
    return upsert_by_day(store, read_parquet_table(spark, root, "deliveries_raw"))


def run_player_stats_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Apply all days but the last, compact the store, and apply the last day to the compacted store."""
    store = MatchStatsStore(new_run_folder(spark, "player-stats-store"), RawTables.from_parquet(spark, root))
    deliveries = read_parquet_table(spark, root, "deliveries_raw")
    last = F.lit(deliveries.agg(F.max(utc_day())).first()[0]).cast("bigint")
    store.apply_by_day(deliveries.filter(utc_day() < last))
    compacted = store.compact(new_run_folder(spark, "compacted-store"))
    compacted.apply_by_day(deliveries.filter(utc_day() == last))
    return compacted.player_stats()
