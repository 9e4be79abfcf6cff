"""Key assignment: dense global ids, per-group sequences and unique lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.sources.scratch import new_run_folder


def _order_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def dense_ids(
    df: DataFrame,
    order: Sequence[str | Column],
    id_column: str,
    buckets: int | None = None,
    work: str | None = None,
) -> DataFrame:
    """Number rows 1..N without gaps in ascending ``order`` (binary string order).

    A plain ``row_number()`` over an unpartitioned window moves every row into
    one task. Instead the rows are range-partitioned on the order columns,
    which samples the data so that buckets stay balanced even when many keys
    share a prefix. Each bucket numbers its own rows, and a bucket's offset is
    the running total of the sizes of the buckets before it; that table has at
    most ``buckets`` rows, so broadcasting it is bounded by construction.
    The order columns must identify a row (ties would get arbitrary ids).

    The bucketed rows are stored once (under ``work``, by default a new
    folder under the checkpoint root) and read back for both uses: range
    boundaries come from sampling, so two separate computations could
    disagree about which bucket a row is in.
    """
    spark = df.sparkSession
    n = buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = _order_columns(order)
    path = work or new_run_folder(spark, "dense-ids")
    df.repartitionByRange(n, *ordered).withColumn("_bucket", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    sizes = ranged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*ordered)
    return (
        ranged.join(F.broadcast(offsets), "_bucket")
        .withColumn(id_column, (F.col("_offset") + F.row_number().over(within)).cast("int"))
        .drop("_bucket", "_offset")
    )


def sequence_within(
    df: DataFrame, group: Sequence[str | Column], order: Sequence[str | Column], column: str
) -> DataFrame:
    """Count 1, 2, ... inside each group in ``order``; groups are numbered independently."""
    window = Window.partitionBy(*group).orderBy(*_order_columns(order))
    return df.withColumn(column, F.row_number().over(window))


def key_map(df: DataFrame, key: str, value: str, order: str | None = None) -> DataFrame:
    """Unique lookup ``key -> value``: the value of the row with the greatest ``order``.

    With no ``order`` the greatest value wins. Rows with a NULL key are left
    out, so joining against the map never adds rows. Partial aggregation keeps
    a hot key from landing in one task.
    """
    keyed = df.filter(F.col(key).isNotNull())
    chosen = F.max_by(value, order) if order is not None else F.max(value)
    return keyed.groupBy(key).agg(chosen.alias(value))
