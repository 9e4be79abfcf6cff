"""Watch the landing zone and fire once per batch when its last required file arrives."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.plans.jobs import REQUIRED_FILES
from crease.sources.raw import try_read
from crease.streaming.feeds import parquet_stream, run_folders, run_to_completion


def required_progress(listing_stream: DataFrame, required=REQUIRED_FILES) -> DataFrame:
    """Per prefix: which required names have arrived and the latest arrival among them."""
    required = list(required)
    name = F.substring_index(F.col("object_key"), "/", -1)
    wanted = listing_stream.filter(
        (F.col("object_key") == F.concat(F.col("prefix"), name)) & name.isin(*required)
    ).withColumn("_name", name)
    return wanted.groupBy("prefix").agg(
        *[F.max((F.col("_name") == n).cast("int")).alias(f"_has{i}") for i, n in enumerate(required)],
        F.max("modified_at").alias("completed_at"),
    )


def start_arrival_trigger(
    listing_stream: DataFrame,
    out: str,
    checkpoint: str,
    on_complete: Callable[[str], None] | None = None,
    required=REQUIRED_FILES,
    on_resume: Callable[[str], None] | None = None,
) -> None:
    """Record (prefix, completed_at) once per batch whose required files are all there.

    Each epoch writes the batches it completed to ``out/epoch=N``, leaving
    out batches fired by earlier epochs. ``on_complete`` is called on the
    driver once for each of them, e.g. to start the dimension job. The start
    is recorded in ``out-starts`` before the call. If the driver stops before
    the epoch is committed, the retried epoch finds the record and calls
    ``on_resume`` instead, which should finish what the first call began.
    Without ``on_resume`` it calls ``on_complete`` again, so no start is lost;
    a build replaces its own output, so starting it anew does no harm.
    """
    required = list(required)
    spark = listing_stream.sparkSession
    out = out.rstrip("/")
    starts = f"{out}-starts"

    def fire(progress: DataFrame, epoch: int) -> None:
        done = progress.filter(" AND ".join(f"_has{i} = 1" for i in range(len(required)))).select("prefix", "completed_at")
        fired = try_read(spark.read.schema("prefix string, epoch bigint").parquet, out)
        if fired is not None:
            done = done.join(fired.filter(F.col("epoch") < int(epoch)).select("prefix"), "prefix", "left_anti")
        path = f"{out}/epoch={int(epoch)}"
        done.write.mode("overwrite").parquet(path)
        if on_complete is None:
            return
        batches = spark.read.parquet(path).select("prefix")
        started = try_read(spark.read.schema("prefix string").parquet, starts)
        if started is not None:
            for row in batches.join(started, "prefix", "left_semi").toLocalIterator():
                (on_resume or on_complete)(row["prefix"])
            batches = batches.join(started, "prefix", "left_anti")
        for row in batches.toLocalIterator():
            spark.createDataFrame([(row["prefix"],)], "prefix string").write.mode("append").parquet(starts)
            on_complete(row["prefix"])

    writer = required_progress(listing_stream, required).writeStream.outputMode("update").foreachBatch(fire)
    run_to_completion(writer, checkpoint)


def read_fired(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select("prefix", "completed_at")


def run_streaming_arrival_trigger(spark: SparkSession, root: str) -> DataFrame:
    out, checkpoint = run_folders(spark, "arrival-trigger")
    stream = parquet_stream(spark, f"{root.rstrip('/')}/landing_objects.parquet")
    start_arrival_trigger(stream, out, checkpoint)
    return read_fired(spark, out)


STREAMING_ARRIVAL_TRIGGER_SQL = """
SELECT prefix, max(modified_at) AS completed_at FROM landing_objects
WHERE object_key IN (prefix || 'points_table.csv', prefix || 'matches.csv', prefix || 'deliveries.csv', prefix || 'stadiums.json')
GROUP BY prefix HAVING count(DISTINCT object_key) = 4
"""
