"""Packing of tokenised documents into sequences of a fixed size, as few as possible.

A configuration says how many pieces of each length share a sequence. The linear program over
all configurations needs only the histogram of lengths, which the sequence size bounds. It is
solved by multiplicative weights: each step prices the lengths by how far they lag behind and
adds the configuration of the highest price, found by a knapsack dynamic program. The rounded
configurations take most pieces; those left over are filled in, longest first. Of several
roundings the one with the fewest sequences is used.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.common import map_batches, store
from crease.llm.token_files import token_lists
from crease.llm.tokens import shared_encoder, tokenizer_file

SEQUENCE_TOKENS = 2048
#: Configurations that the linear program's solution is made of, at most.
STEPS = 400
#: Shares of the linear program's solution that are tried as they are; filling in needs some choice.
ROUNDED_SHARES = (0.9, 0.8, 0.5, 0.0)
_ROWS = 500

Configuration = dict[int, int]


def _dearest(prices: np.ndarray, lengths: np.ndarray, size: int) -> Configuration:
    """The configuration of the highest total price that fits into size."""
    best, choice = np.zeros(size + 1), np.full(size + 1, -1)
    upto = np.searchsorted(lengths, np.arange(size + 1), side="right")
    for room in range(int(lengths[0]), size + 1):
        worth = best[room - lengths[: upto[room]]] + prices[: upto[room]]
        choice[room] = worth.argmax()
        best[room] = worth[choice[room]]
    found: Configuration = {}
    room = size
    while room >= lengths[0]:
        length = int(lengths[choice[room]])
        found[length] = found.get(length, 0) + 1
        room -= length
    return found


def _fill(left: dict[int, int], size: int) -> Iterator[tuple[Configuration, int]]:
    """Pack what is left: the longest piece first, then the longest that still fits."""
    lengths = sorted(length for length, n in left.items() if n)
    while lengths:
        room, found = size, {}
        at = len(lengths)
        while at and room:
            length = lengths[at - 1]
            n = min(room // length, left[length])
            if n:
                found[length] = n
                room -= n * length
            at = min(at - 1, bisect_right(lengths, room))
        repeats = min(left[length] // n for length, n in found.items())
        yield found, repeats
        for length, n in found.items():
            left[length] -= n * repeats
        lengths = [length for length in lengths if left[length]]


def plan_sequences(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[Configuration, int]]:
    """Configurations and how often each is used, holding every piece of the histogram once."""
    pieces = {length: n for length, n in histogram.items() if n}
    full = [({size: 1}, pieces.pop(size))] if size in pieces else []
    if not pieces:
        return full
    lengths = np.array(sorted(pieces))
    wanted = np.array([pieces[length] for length in lengths.tolist()], float)
    packed, uses = np.zeros(len(lengths)), []
    for _ in range(STEPS):
        lag = packed / wanted
        prices = np.exp(-8 * (lag - lag.min()) / max(lag.mean(), 1e-9)) / wanted if packed.any() else lengths / size
        found = _dearest(prices, lengths, size)
        at = np.searchsorted(lengths, list(found))
        n = np.fromiter(found.values(), float)
        amount = (wanted[at] / n).min()
        packed[at] += amount * n
        uses.append((found, amount))
    uses.sort(key=lambda use: -sum(length * n for length, n in use[0].items()))
    middle = max(1e-9, float(np.median(packed / wanted)))

    def rounded(share: float) -> list[tuple[Configuration, int]]:
        left, plan = dict(pieces), []
        for found, amount in uses:
            repeats = min(int(amount * share / middle), *(left[length] // n for length, n in found.items()))
            if repeats:
                plan.append((found, repeats))
                for length, n in found.items():
                    left[length] -= n * repeats
        return plan + list(_fill(left, size))

    return full + min(map(rounded, ROUNDED_SHARES), key=lambda plan: sum(repeats for _, repeats in plan))


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, size: int = SEQUENCE_TOKENS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The pieces of every tokenised document, stored, each of size tokens at most.

    Each whole text is encoded and end_id appended; null is an empty text. Only a document
    that is too long is cut, so that all its pieces but the first are full. Returns (id, piece,
    start, length, tokens, ids_crc32), and in part and turn the place among the equally long
    pieces of a partition.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = shared_encoder(definition.value), TaskContext.get().partitionId()
        turns = [0] * (size + 1)
        for whole in batches:
            for first in range(0, whole.num_rows, _ROWS):
                batch, source, rows, pieces = whole.slice(first, _ROWS), [], [], []
                for i, text in enumerate(batch.column(1)):
                    ids = encoder.encode(text.as_py()) + end
                    n = len(ids) // 4
                    starts = [0, *range(n % size or size, n, size)]
                    for piece, (a, b) in enumerate(zip(starts, [*starts[1:], n])):
                        source.append(i)
                        pieces.append(ids[4 * a : 4 * b])
                        rows.append((piece, a, b - a, zlib.crc32(pieces[-1]), part, turns[b - a]))
                        turns[b - a] += 1
                columns = list(zip(*rows)) or [()] * 6
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(source, pa.int64())), pa.array(columns[0], pa.int32()), *(pa.array(x, pa.int64()) for x in columns[1:4]),
                        pa.array(columns[4], pa.int32()), pa.array(columns[5], pa.int64()), token_lists(pieces),
                    ],
                    ["id", "piece", "start", "length", "ids_crc32", "part", "turn", "tokens"],
                )

    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, ids_crc32 long, part int, turn long, tokens array<int>"
    return store(map_batches(docs.select(id_column, text_column), cut, schema).withColumnRenamed("id", id_column), "pieces")


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """pieces with the sequence_id and offset at which each stands.

    The driver sees only how many pieces of each length there are. Equally long pieces are
    numbered through by the totals of their partitions; the number gives the sequence.
    """
    counts = store(pieces.groupBy("length", "part").count(), "piece-counts")
    histogram = {row[0]: row[1] for row in counts.groupBy("length").agg(F.sum("count")).collect()}
    places: dict[int, list[tuple[int, int, int, int]]] = {length: [] for length in histogram}
    taken, sequence = dict.fromkeys(histogram, 0), 0
    for found, repeats in plan_sequences(histogram, size):
        offset = 0
        for length, n in found.items():
            places[length].append((taken[length], n, sequence, offset))
            taken[length] += n * repeats
            offset += length * n
        sequence += repeats
    shared = pieces.sparkSession.sparkContext.broadcast({length: np.array(rows, np.int64) for length, rows in places.items()})

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("length", "number"))
            sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
            for length in np.unique(lengths):
                rows, own = shared.value[int(length)], np.flatnonzero(lengths == length)
                first, n, start, offset = rows[np.searchsorted(rows[:, 0], numbers[own], side="right") - 1].T
                sequences[own] = start + (numbers[own] - first) // n
                offsets[own] = offset + (numbers[own] - first) % n * length
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), batch.column("length"), batch.column("turn"), pa.array(sequences), pa.array(offsets)],
                ["part", "length", "turn", "sequence_id", "offset"],
            )

    before = F.sum("count").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    firsts = store(counts.select("length", "part", F.coalesce(before, F.lit(0)).alias("first")), "piece-numbers")
    numbered = pieces.select("length", "part", "turn").join(firsts, ["length", "part"])
    numbered = numbered.select("part", "length", "turn", (F.col("first") + F.col("turn")).alias("number"))
    placed = map_batches(numbered, place, "part int, length long, turn long, sequence_id long, offset long")
    return pieces.join(placed, ["part", "length", "turn"]).drop("part", "turn")


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents and return each piece's place and checksum."""
    pieces = cut_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"), 0)
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
