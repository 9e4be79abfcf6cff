"""Cleaned deliveries appended continuously, without resent copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.plans.warehouse import RawTables, Warehouse, build_deliveries
from crease.streaming.feeds import parquet_stream, run_folders, run_to_completion, without_resends


def start_clean_deliveries(deliveries_stream: DataFrame, match_ids: DataFrame, out: str, checkpoint: str) -> None:
    """Append cleaned deliveries to the Parquet table at ``out`` (exactly once through the file sink).

    Identical resends are dropped, also across restarts. The match-key lookup is static and
    joined to each micro-batch (a stream-static join); it is small and broadcast when proven so.
    """
    writer = (
        build_deliveries(without_resends(deliveries_stream, checkpoint), match_ids)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out)
    )
    run_to_completion(writer, checkpoint)


def run_streaming_clean_deliveries(spark: SparkSession, root: str) -> DataFrame:
    out, checkpoint = run_folders(spark, "stream-deliveries")
    static = Warehouse(RawTables.from_parquet(spark, root))
    stream = parquet_stream(spark, f"{root.rstrip('/')}/deliveries_raw.parquet")
    start_clean_deliveries(stream, static.match_ids, out, checkpoint)
    return spark.read.parquet(out)
