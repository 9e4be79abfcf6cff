"""The landing zone: what each batch folder holds, and how far its latest build came."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.plans.jobs import ALL_TABLES, REQUIRED_FILES, batch_readiness
from crease.sources.raw import read_parquet_table


def landing_inventory(listing: DataFrame, required: Iterable[str] = REQUIRED_FILES) -> DataFrame:
    """Per landing batch: its number of files, its empty files and the required files it lacks.

    ``listing`` holds (object_key, prefix, size_bytes), one row per stored file. An empty file
    isn't missing, but a build that reads it finds no rows, so both lists matter before a start.
    Paths in ``empty_files`` are relative to the batch and ascend by code point.
    """
    inner = F.expr("substring(object_key, length(prefix) + 1)")
    files = listing.groupBy("prefix").agg(
        F.count(F.lit(1)).alias("files"),
        F.array_sort(F.collect_list(F.when(F.col("size_bytes") == 0, inner))).alias("empty_files"),
    )
    return files.join(batch_readiness(listing, required), "prefix")


def batch_build_status(listing: DataFrame, build_log: DataFrame, tables: Iterable[str] = ALL_TABLES) -> DataFrame:
    """Per landing batch: the tables that its latest build wrote and those still open.

    The latest build is the one with the greatest number among those started. What earlier
    builds finished no longer counts, as the latest one replaces it. Log lines may repeat and
    come in any order. A batch that was never built has all tables open and no build number.
    """
    tables = list(tables)
    written = (F.col("event") == "table_written") & F.col("table_name").isin(*tables)
    builds = build_log.filter((F.col("event") == "started") | written).groupBy("prefix", "build_id").agg(
        F.max(F.col("event") == "started").alias("started"),
        F.collect_set(F.when(written, F.col("table_name"))).alias("written"),
    )
    latest = builds.filter("started").groupBy("prefix").agg(
        F.max("build_id").alias("build_id"), F.max_by("written", "build_id").alias("written")
    )
    names = F.array(*map(F.lit, tables))
    done = F.coalesce(F.col("written"), F.array().cast("array<string>"))
    return (
        listing.select("prefix").distinct().join(latest, "prefix", "left")
        .select(
            "prefix", "build_id",
            F.filter(names, lambda name: F.array_contains(done, name)).alias("complete_tables"),
            F.filter(names, lambda name: ~F.array_contains(done, name)).alias("open_tables"),
        )
        .withColumn("complete", F.size("open_tables") == 0)
    )


def run_landing_batch_build_status(spark: SparkSession, root: str) -> DataFrame:
    return batch_build_status(read_parquet_table(spark, root, "landing_objects"), read_parquet_table(spark, root, "build_log"))


# The same reports in plain SQL (DuckDB dialect), for tests.

LANDING_BATCH_BUILD_STATUS_SQL = """
WITH names AS (SELECT ['venues', 'points_table', 'matches', 'deliveries', 'players', 'player_stats'] AS tables),
latest AS (SELECT prefix, max(build_id) AS build_id FROM build_log WHERE event = 'started' GROUP BY prefix),
written AS (
  SELECT l.prefix, list(DISTINCT b.table_name) AS written
  FROM latest l JOIN build_log b ON b.prefix = l.prefix AND b.build_id = l.build_id AND b.event = 'table_written'
  GROUP BY l.prefix),
batches AS (
  SELECT o.prefix, l.build_id, coalesce(w.written, []) AS written, n.tables
  FROM (SELECT DISTINCT prefix FROM landing_objects) o
  LEFT JOIN latest l ON o.prefix = l.prefix LEFT JOIN written w ON o.prefix = w.prefix CROSS JOIN names n)
SELECT prefix, build_id, list_filter(tables, lambda t: list_contains(written, t)) AS complete_tables,
       list_filter(tables, lambda t: NOT list_contains(written, t)) AS open_tables,
       len(list_filter(tables, lambda t: NOT list_contains(written, t))) = 0 AS complete
FROM batches
"""
