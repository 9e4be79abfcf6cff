"""Stream sources and the plumbing shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators.rows import distinct_rows, new_rows
from crease.sources.raw import try_read
from crease.sources.scratch import new_run_folder


#: Most new files in one micro-batch, so that the first one over a long feed stays bounded.
FILES_PER_TRIGGER = 1000
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def parquet_stream(spark: SparkSession, path: str, max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A Parquet table read as a stream of new files, with the schema of what is there now.

    A table stored as a folder is watched as such; a table stored as a single
    file is watched through its parent folder, restricted to that file name.
    """
    path = path.rstrip("/")
    current = spark.read.parquet(path)
    reader = spark.readStream.schema(current.schema).option("maxFilesPerTrigger", int(max_files_per_trigger))
    files = current.inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(path.split("/")[-1])
    if single_file:
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def run_to_completion(writer, checkpoint: str) -> None:
    """Start a stream writer, process everything available now, and stop.

    State is kept on the executors' disks, not in their memory, unless the session names a state
    store of its own. A restarted query goes on with the store that it began with.
    """
    spark = SparkSession.active()
    own_choice = spark.conf.get(_STATE_STORE, None)
    if not own_choice:
        spark.conf.set(_STATE_STORE, _ON_DISK)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        if not own_choice:
            spark.conf.unset(_STATE_STORE)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def without_resends(stream: DataFrame, checkpoint: str, sent_at: str = "recorded_at") -> DataFrame:
    """A stream of the rows of ``stream`` that are available now, each distinct row once, also across restarts.

    New rows are stored as a Parquet table in the ``checkpoint`` folder and streamed from there.
    That table is also the memory of what came before. It takes about as much disk as the feed's
    own files; a state store keeps every row uncompressed and in copies. A resent row has the
    same time ``sent_at``, so a micro-batch is only compared with stored rows from its own span
    of time. A retried micro-batch replaces what it stored.
    """
    received = f"{checkpoint.rstrip('/')}/received"

    def store(batch: DataFrame, epoch: int) -> None:
        earlier = try_read(batch.sparkSession.read.parquet, received)
        if earlier is not None:
            earlier = earlier.filter(F.col("epoch") < int(epoch)).select(*batch.columns)
            micros = F.unix_micros(sent_at)
            first, last = batch.agg(F.min(micros), F.max(micros)).first()
            span = [F.timestamp_micros(F.lit(edge).cast("bigint")) for edge in (first, last)]
            earlier = earlier.filter(F.col(sent_at).isNull() | F.col(sent_at).between(*span))
        new = distinct_rows(batch) if earlier is None else new_rows(batch, earlier)
        new.write.mode("overwrite").parquet(f"{received}/epoch={int(epoch)}")

    run_to_completion(stream.writeStream.foreachBatch(store), f"{checkpoint.rstrip('/')}/received-checkpoint")
    return parquet_stream(stream.sparkSession, received).select(*stream.columns)


def epoch_writer(out: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink writing each micro-batch to ``out/epoch=N``, replacing a retried epoch."""

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out.rstrip('/')}/epoch={int(epoch)}")

    return write


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """From epoch-tagged updates, the last version of each key."""
    values = [c for c in updates.columns if c not in keys and c != "epoch"]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("epoch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_folders(spark: SparkSession, label: str) -> tuple[str, str]:
    """(output folder, checkpoint folder) for a new run of a streaming job."""
    base = new_run_folder(spark, label)
    return f"{base}/output", f"{base}/checkpoint"
