"""Listing of real folder trees, spread over tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_batches(spark: SparkSession, root: str, zone: str = "") -> DataFrame:
    """Every file under the folders that stand directly in ``root/zone``, one folder per batch.

    Returns (object_key, prefix, size_bytes, modified_at): the file's path and its batch
    folder's path, both relative to ``root``. Only names and sizes are read. Empty files and
    names that start with '_' or '.' count too, which Spark's own readers skip. One task reads
    the names of the batch folders, then each folder is listed in a task of its own choice of
    executor, so the driver never holds the listing. A missing root gives no rows. Works on
    every file system that Arrow can open (local, HDFS, S3, GCS).
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(root)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    address = files.makeQualified(folder).toUri().toString().replace("s3a:", "s3:", 1)
    if address.startswith("file:/") and not address.startswith("file://"):
        address = "file://" + address[len("file:"):]
    zone = f"{zone.strip('/')}/" if zone.strip("/") else ""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSelector, FileSystem, FileType

        for _ in rows:
            store, top = FileSystem.from_uri(address)
            found = store.get_file_info(FileSelector(f"{top.rstrip('/')}/{zone}", allow_not_found=True))
            names = [f"{zone}{item.base_name}/" for item in found if item.type == FileType.Directory]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["prefix"])

    def contents(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSelector, FileSystem, FileType

        store, top = FileSystem.from_uri(address)
        top = top.rstrip("/") + "/"
        for row in rows:
            for prefix in row.column(0).to_pylist():
                found = [f for f in store.get_file_info(FileSelector(top + prefix, recursive=True)) if f.type == FileType.File]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([prefix + f.path.removeprefix(top + prefix) for f in found], pa.string()),
                        pa.array([prefix] * len(found), pa.string()),
                        pa.array([f.size for f in found], pa.int64()),
                        pa.array([f.mtime_ns // 1000 for f in found], pa.int64()),
                    ],
                    ["object_key", "prefix", "size_bytes", "modified"],
                )

    names = spark.range(1, numPartitions=1).mapInArrow(batches, "prefix string").repartition("prefix")
    found = names.mapInArrow(contents, "object_key string, prefix string, size_bytes bigint, modified bigint")
    return found.select("object_key", "prefix", "size_bytes", F.timestamp_micros("modified").alias("modified_at"))
