"""Helpers shared by the corpus operators: stored tables, id batches and components."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.sources.scratch import new_run_folder

_PACKAGE = Path(__file__).resolve().parents[1]
_supplied: set[str] = set()
#: Bits (8 MB in all) that mark wanted ids, so that few other rows are shuffled.
MARKS = 2**26


def supply_package(spark: SparkSession) -> None:
    """Send this package to the Python workers of every executor, once per application."""
    application = spark.sparkContext.applicationId
    if application not in _supplied:
        archive = f"{tempfile.mkdtemp(prefix='crease-')}/{_PACKAGE.name}"
        shutil.make_archive(archive, "zip", _PACKAGE.parent, _PACKAGE.name)
        spark.sparkContext.addPyFile(f"{archive}.zip")
        _supplied.add(application)


_kept: dict = {}


def kept_in_worker(key: object, make: Callable | None = None) -> object:
    """What make() gave for key, kept by this Python worker between tasks.

    Only one object is kept: asking for another drops it first, so that the memories of several
    operators never add up in a worker that serves one after the other.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make() if make else None
    return _kept[key]


def map_batches(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """Run a function of this package over the Arrow batches of every partition of df."""
    supply_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def store(df: DataFrame, label: str) -> DataFrame:
    """Write df as Parquet to the shared scratch folder and return the table read back.

    This cuts the lineage: later steps and lost executors read the files instead of
    computing df again.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def marked_rows(docs: DataFrame, ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """docs with a column _marked: true for every id in the column _wanted of ids and for few others.

    The ids grow with docs, so they are not broadcast. A bitmap of their hashes is, which has a fixed size.
    """
    slot = F.pmod(F.xxhash64(F.col("_wanted")), F.lit(MARKS))
    marks = ids.groupBy(F.bitmap_bucket_number(slot).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("_bits"))
    own = F.pmod(F.xxhash64(F.col(id_column)), F.lit(MARKS))
    place = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substring("_bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.join(F.broadcast(marks), F.bitmap_bucket_number(own) == F.col("_bucket"), "left")
    return found.withColumn("_marked", F.coalesce(F.getbit(byte, (place % 8).cast("int")) == 1, F.lit(False))).drop("_bucket", "_bits")


def rows_with_ids(docs: DataFrame, ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of docs whose id is in the column _wanted of ids, which holds each id once.

    Nearly all other rows are dropped where they are read (see marked_rows). An inner join keeps
    this order; the optimizer would move a semi join in front of the bitmap.
    """
    likely = marked_rows(docs, ids, id_column).where("_marked")
    return likely.join(ids.hint("merge"), F.col(id_column) == F.col("_wanted")).select(docs.columns)


def rows_without_ids(docs: DataFrame, ids: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of docs whose id is null or not in the column _wanted of ids; the others are shuffled, these hardly."""
    marked = marked_rows(docs, ids, id_column)
    doubtful = marked.where("_marked").join(ids, F.col(id_column) == F.col("_wanted"), "left").where(F.col("_wanted").isNull())
    return marked.where("NOT _marked").select(docs.columns).union(doubtful.select(docs.columns))


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of links (a, b) with the smallest node it can reach.

    Returns (node, component) for the nodes that have a link to another node. Alternates
    the large-star and small-star steps, which turn any graph into stars around its
    smallest nodes in a logarithmic number of rounds; each round is stored. Links with a
    null end and links of a node to itself are ignored.
    """
    edges = store(
        links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(),
        "links",
    )
    before = _fingerprint(edges)
    while before[0]:
        both = edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")).union(edges.select("lo", "hi"))
        centre = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = store(
            edges.join(centre, edges["lo"] == centre["u"]).select("hi", F.col("m").alias("lo")).distinct(),
            "large-star",
        )
        least = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(least.withColumnRenamed("hi", "u"), F.col("hi") == F.col("u"))
        edges = store(
            small.where("lo > m").select(F.col("lo").alias("hi"), F.col("m").alias("lo")).union(least).distinct(),
            "small-star",
        )
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        edges.select("lo", "lo").distinct()
    )
