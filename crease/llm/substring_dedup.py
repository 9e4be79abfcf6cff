"""Removal of repeated byte strings by suffix arrays over the places that may repeat.

A text loses each byte of every 50-byte string that also stands in a document with a smaller id.

1. Each 50-byte window has an anchor: the 20-byte gram in it with the smallest hash. Equal
   windows have equal anchors, so only windows whose anchor stands in two documents matter.
2. The stretches around such anchors are dealt into shards by anchor, so equal windows meet.
   Each shard ranks all its suffixes by their first 8 bytes, then refines the ranks to 16, 32
   and 50 bytes. Suffixes of equal rank have a common prefix of 50 bytes or more.
3. Anchors too frequent for one shard are split over several. Their distinct windows are
   merged across the shards by a shuffled aggregation in place of a binary search, which
   would need every shard to read every other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.common import map_batches, store

WINDOW = 50
GRAM = 20
#: Grams in a window, of which the one with the smallest hash is the anchor.
CHOICES = WINDOW - GRAM + 1
#: Stretches in a shard, on average; an anchor with more is split.
SHARD_ROWS = 100_000
#: Bytes of a text that are searched for anchors at a time.
_SEGMENT = 4 << 20

_PLACE_BITS = np.uint64(23)


def _words_at(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as a number that sorts like them."""
    words, width = data.astype(np.uint64), 1
    while width < 8:
        words = (words[:-width] << np.uint64(8 * width)) | words[width:]
        width *= 2
    return words


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and number of windows of each run of windows with one anchor."""
    found = []
    for begin in range(0, len(text) - WINDOW + 1, _SEGMENT):
        data = np.frombuffer(text, np.uint8)[begin : begin + _SEGMENT + WINDOW - 1]
        words = _words_at(data)
        hashes = _mix(_mix(_mix(words[: len(data) - GRAM + 1]) + words[8 : len(data) - GRAM + 9]) + words[GRAM - 8 :])
        least = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while width < CHOICES:
            step = min(width, CHOICES - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        places = least & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))
        first = np.flatnonzero(np.concatenate([[True], places[1:] != places[:-1]]))
        found.append((hashes[places[first]].view(np.int64), first + begin, np.diff(np.append(first, len(places)))))
    if not found:
        return (np.empty(0, np.int64),) * 3
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _bytes(text: pa.Scalar) -> bytes:
    return text.as_buffer().to_pybytes() if text.is_valid else b""


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 1000):
            batch = whole.slice(at, 1000)
            hashes = [np.unique(anchors(_bytes(text))[0]) for text in batch.column(1)]
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), list(map(len, hashes)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(hashes)), pa.array(ids, pa.int64())], ["anchor", "id"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of all windows with an anchor that the document shares with another."""
    for whole in batches:
        for at in range(0, whole.num_rows, 500):
            batch, rows = whole.slice(at, 500), []
            for key, text, shared in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                data = _bytes(text)
                hashes, first, count = anchors(data)
                for i in np.flatnonzero(np.isin(hashes, shared.values.to_numpy())).tolist():
                    rows.append((int(hashes[i]), key, int(first[i]), data[first[i] : first[i] + count[i] + WINDOW - 1]))
            columns = list(zip(*rows)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], ["anchor", "id", "start", "bytes"])


def suffix_ranks(data: np.ndarray) -> np.ndarray:
    """Ranks of the suffixes by their first 50 bytes; equal ranks are equal strings."""
    _, rank = np.unique(_words_at(data), return_inverse=True)
    width = 8
    while width < WINDOW:
        step = min(width, WINDOW - width)
        pairs = rank[:-step].astype(np.uint64) << np.uint64(32) | rank[step:].astype(np.uint64)
        _, rank = np.unique(pairs, return_inverse=True)
        width += step
    return rank


def _merged(ids: np.ndarray, starts: np.ndarray) -> pa.Table:
    """Runs (id, start, end) of the bytes that the windows at starts cover, given in any order."""
    order = np.lexsort((starts, ids))
    ids, starts = ids[order], starts[order]
    new = np.concatenate([[True], (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + WINDOW)]) if len(ids) else np.empty(0, bool)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(ids)) - 1 if len(first) else first
    return pa.table({"id": pa.array(ids[first], pa.int64()), "start": pa.array(starts[first], pa.int64()), "end": pa.array(starts[last] + WINDOW, pa.int64())})


def _repeats_in_shard(table: pa.Table) -> pa.Table:
    table = table.combine_chunks()
    texts, which = np.unique(np.array(table.column("bytes").to_pylist(), object), return_inverse=True)
    ids, starts = table.column("id").to_numpy(), table.column("start").to_numpy()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes) - sizes
    rank = suffix_ranks(np.frombuffer(b"".join(texts.tolist()), np.uint8))
    first_id = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(first_id, which, ids)
    windows = sizes - WINDOW + 1
    inside = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    ranks = rank[np.repeat(begins, windows) + inside]
    earliest = np.full(int(rank.max()) + 1, np.iinfo(np.int64).max)
    np.minimum.at(earliest, ranks, np.repeat(first_id, windows))
    of_window = earliest[ranks]

    n = windows[which]
    offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    repeated = of_window[np.repeat((np.cumsum(windows) - windows)[which], n) + offset] < np.repeat(ids, n)
    return _merged(np.repeat(ids, n)[repeated], (np.repeat(starts, n) + offset)[repeated])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            (data[i : i + WINDOW], key, start + i)
            for key, start, data in zip(*(batch.column(name).to_pylist() for name in ("id", "start", "bytes")))
            for i in range(len(data) - WINDOW + 1)
        ]
        columns = list(zip(*rows)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, (pa.binary(), pa.int64(), pa.int64()))], ["window", "id", "start"])


def repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, runs) with the byte ranges (start, end) of each text that earlier documents hold.

    Earlier means with a smaller id. Rows with a null id or text have none; rows that repeat an
    id don't count as copies of each other.
    """
    texts = docs.where(F.col(id_column).isNotNull() & (F.octet_length(text_column) >= WINDOW))
    texts = texts.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text"))
    rows = map_batches(texts, _anchor_rows, "anchor long, id long")
    shared = rows.groupBy("anchor").agg(F.min("id").alias("a"), F.max("id").alias("b"), F.count("*").alias("n"))
    shared = store(shared.where("a < b").select("anchor", "n"), "shared-anchors")
    own = rows.join(shared, "anchor").groupBy("id").agg(F.collect_list("anchor").alias("anchors"))
    stretches = map_batches(texts.join(own, "id"), _stretches, "anchor long, id long, start long, bytes binary")

    total = shared.agg(F.sum("n")).first()[0] or 0
    shards = total // SHARD_ROWS + 1
    often = store(shared.where(F.col("n") > SHARD_ROWS).select("anchor"), "frequent-anchors")
    split = not often.isEmpty()
    if split:
        stretches = store(stretches, "stretches")
    usual = stretches.join(often, "anchor", "left_anti") if split else stretches
    usual = usual.withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards)))
    runs = usual.groupBy("shard").applyInArrow(_repeats_in_shard, "id long, start long, end long")
    if split:
        windows = map_batches(stretches.join(often, "anchor", "left_semi"), _windows, "window binary, id long, start long")
        earliest = store(windows.groupBy("window").agg(F.min("id").alias("earliest")), "frequent-windows")
        later = windows.join(earliest, "window").where("earliest < id")
        runs = runs.union(later.select("id", "start", (F.col("start") + WINDOW).alias("end")))
    return runs.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("runs"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, runs in zip(batch.column(1), batch.column(2)):
            data, kept, done, spans = _bytes(text), [], 0, 0
            for run in runs.as_py() or ():
                if run["start"] > done or not spans:
                    kept.append(data[done : run["start"]])
                    spans += 1
                done = max(done, run["end"])
            kept.append(data[done:])
            rows.append((len(data), spans, b"".join(kept)))
        n, spans, kept = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], ["id", "n_bytes", "n_spans", "kept"]
        )


def remove_repeated_bytes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What is left of each whole text as UTF-8 bytes once repeated strings are gone.

    Returns (id, n_bytes, n_spans, kept), one row per row of docs: the size before, the number
    of maximal removed runs, and the remaining bytes. Null is an empty text. What is left may
    split a character, so it is binary. Other columns are ignored.
    """
    runs = store(repeated_bytes(docs, id_column, text_column), "repeated-bytes").withColumnRenamed("id", "_run_id")
    kind = docs.schema[id_column].dataType.simpleString()
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text"))
    found = found.join(runs, found["id"] == runs["_run_id"], "left").select("id", "text", "runs")
    return map_batches(found, _cut, f"id {kind}, n_bytes long, n_spans long, kept binary").withColumnRenamed("id", id_column)


def run_substring_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Size, removed bytes and checksum of the rest for every document."""
    found = remove_repeated_bytes(spark.read.parquet(f"{root}/documents.parquet"))
    removed = F.col("n_bytes") - F.octet_length("kept")
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
