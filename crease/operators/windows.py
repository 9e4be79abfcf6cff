"""Ordered windows that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.sources.scratch import new_run_folder


def trailing_mean(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    rows: int,
    output: str,
    parts: int | None = None,
    work: str | None = None,
) -> DataFrame:
    """Mean of ``value`` over each row and the ``rows - 1`` rows before it within ``key``.

    Equal to ``avg(value) OVER (PARTITION BY key ORDER BY order ROWS BETWEEN
    rows - 1 PRECEDING AND CURRENT ROW)``, without sending all rows of a key
    to one task:

    1. rows are range-partitioned on (key, order), so a key with many rows is
       spread over consecutive parts;
    2. within a (part, key) group each row gets its local position and
       running total;
    3. per key, the counts and totals of its earlier parts (a table with one
       row per part and key) turn those into the key-wide position ``i`` and
       running total ``S(i)``;
    4. the mean is ``(S(i) - S(i - rows)) / min(i, rows)``, where ``S(i - rows)``
       comes from an equi-join on (key, position).

    ``value`` must be integral (running totals stay exact); the order columns
    must identify a row within a key. The range-partitioned rows are stored
    once (under ``work``, by default a new folder under the checkpoint root)
    and read back for both uses, because range boundaries come from sampling
    and two separate computations could disagree.
    """
    spark = df.sparkSession
    n = parts or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = [F.col(c).asc_nulls_first() for c in order]
    path = work or new_run_folder(spark, "trailing")
    df.repartitionByRange(n, F.col(key).asc_nulls_first(), *ordered).withColumn(
        "_part", F.spark_partition_id()
    ).write.parquet(path)
    ranged = spark.read.parquet(path)
    local = Window.partitionBy("_part", key).orderBy(*ordered)
    stepped = ranged.withColumns(
        {
            "_local_pos": F.row_number().over(local),
            "_local_sum": F.sum(F.col(value)).over(local.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        }
    )
    per_part = ranged.groupBy("_part", key).agg(
        F.count(F.lit(1)).alias("_cnt"), F.sum(F.col(value)).alias("_tot")
    )
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        F.col("_part").alias("_o_part"),
        F.col(key).alias("_o_key"),
        F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_pos_before"),
        F.coalesce(F.sum("_tot").over(earlier), F.lit(0)).alias("_sum_before"),
    )
    same_group = (stepped["_part"] == offsets["_o_part"]) & stepped[key].eqNullSafe(offsets["_o_key"])
    placed = stepped.join(offsets, same_group).select(
        *df.columns,
        (F.col("_pos_before") + F.col("_local_pos")).alias("_pos"),
        (F.col("_sum_before") + F.col("_local_sum")).alias("_cum"),
    )
    back = placed.select(
        F.col(key).alias("_back_key"), (F.col("_pos") + rows).alias("_back_pos"), F.col("_cum").alias("_cum_before")
    )
    joined = placed.join(
        back, (placed[key].eqNullSafe(back["_back_key"])) & (placed["_pos"] == back["_back_pos"]), "left"
    )
    mean = (F.col("_cum") - F.coalesce(F.col("_cum_before"), F.lit(0))) / F.least(F.col("_pos"), F.lit(rows))
    return joined.select(*df.columns, mean.cast("double").alias(output))
