"""Per-match player figures kept current while deliveries stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.plans.incremental import MatchStatsStore
from crease.plans.warehouse import RawTables
from crease.streaming.feeds import parquet_stream, run_folders, run_to_completion, without_resends


def start_player_stats(deliveries_stream: DataFrame, store: MatchStatsStore, checkpoint: str) -> None:
    """Merge each micro-batch of new deliveries, without identical resends, into ``store``.

    The epoch number is the batch number, so a micro-batch retried after a
    failure rewrites the same store partitions instead of adding to them.
    """
    writer = without_resends(deliveries_stream, checkpoint).writeStream.foreachBatch(
        lambda batch, epoch: store.apply(int(epoch), batch)
    )
    run_to_completion(writer, checkpoint)


def run_streaming_player_stats(spark: SparkSession, root: str) -> DataFrame:
    out, checkpoint = run_folders(spark, "stream-player-stats")
    store = MatchStatsStore(out, RawTables.from_parquet(spark, root))
    start_player_stats(parquet_stream(spark, f"{root.rstrip('/')}/deliveries_raw.parquet"), store, checkpoint)
    return store.player_stats()
