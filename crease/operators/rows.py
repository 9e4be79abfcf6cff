"""Whole-row operations: repeated sends and their removal.

Rows are compared on every column with NULL equal to NULL, which is what
grouping does. Equal rows have equal hashes, so a row whose hash occurs once
surely has no copy. Only the hashes of all rows are shuffled; whole rows are
shuffled and compared only where a hash repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.sources.scratch import new_run_folder

# Most repeated hashes that are broadcast. Each is one number, so that many take some 250 MB of an executor.
BROADCAST_HASHES = 4_000_000
_HASH = "_row_hash"


def _split(df: DataFrame, columns: list[str], max_hashes: int) -> tuple[DataFrame | None, DataFrame]:
    """(rows that surely have no copy, all others), compared on ``columns``.

    The repeated hashes are stored and counted. Beyond ``max_hashes`` they aren't broadcast:
    there are no sure rows then, and all rows are among the others. ``df`` is read several
    times, so it must give the same rows each time.
    """
    hashed = df.withColumn(_HASH, F.xxhash64(*[F.col(f"`{c}`") for c in columns]))
    counts = hashed.groupBy(_HASH).agg(F.count(F.lit(1)).alias("_rows"))
    path = new_run_folder(df.sparkSession, "repeated-hashes")
    counts.filter(F.col("_rows") > 1).select(_HASH).write.parquet(path)
    repeated = df.sparkSession.read.schema(f"{_HASH} bigint").parquet(path)
    if repeated.count() > max_hashes:
        return None, df
    repeated = F.broadcast(repeated)
    return hashed.join(repeated, _HASH, "left_anti").drop(_HASH), hashed.join(repeated, _HASH, "left_semi").drop(_HASH)


def distinct_rows(df: DataFrame, max_hashes: int = BROADCAST_HASHES) -> DataFrame:
    """One copy of every distinct row, values unchanged."""
    single, others = _split(df, df.columns, max_hashes)
    return others.distinct() if single is None else single.union(others.distinct())


def new_rows(df: DataFrame, earlier: DataFrame, max_hashes: int = BROADCAST_HASHES) -> DataFrame:
    """One copy of every distinct row of ``df`` that ``earlier``, with the same columns, doesn't hold."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    tagged = df.withColumn("_earlier", F.lit(False)).unionByName(earlier.withColumn("_earlier", F.lit(True)))
    single, others = _split(tagged, df.columns, max_hashes)
    new = others.groupBy(*columns).agg(F.max("_earlier").alias("_earlier"))
    found = new if single is None else single.unionByName(new)
    return found.filter(~F.col("_earlier")).select(*columns)


def repeated_rows(df: DataFrame, count_column: str = "copies", max_hashes: int = BROADCAST_HASHES) -> DataFrame:
    """Every distinct row that occurs two or more times, with its number of copies."""
    _, others = _split(df, df.columns, max_hashes)
    return (
        others.groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias(count_column))
        .filter(F.col(count_column) > 1)
    )
