"""Token files: the ids of every document as Parquet lists, in order of the documents' ids.

Token lists are dictionary encoded; document ids, lengths and positions are delta encoded.
Row groups and pages are kept small and pages indexed, so that a reader gets the lengths, or
the tokens of a few documents, without reading the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.common import map_batches
from crease.llm.tokens import shared_encoder, tokenizer_file
from crease.sources.scratch import new_run_folder

FILE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#tokens.list.element": "true",
}
#: Documents that a worker encodes before it hands them on.
_ROWS = 500


def token_lists(encoded: list[bytes]) -> pa.ListArray:
    """Arrow lists of 32-bit ids from their bytes."""
    ends = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), "<i4")))


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text, append end_id, and write the token files to the new folder path.

    A null text is empty. Rows with a null id come first; rows that repeat an id follow each
    other. The files hold the id, part and row (a document's file and place), n_tokens, tokens.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, row = shared_encoder(definition.value), TaskContext.get().partitionId(), 0
        for whole in batches:
            for first in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(first, _ROWS)
                encoded = [encoder.encode(text.as_py()) + end for text in batch.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0), pa.array([part] * len(encoded), pa.int32()), pa.array(range(row, row + len(encoded)), pa.int64()),
                        pa.array([len(ids) // 4 for ids in encoded], pa.int64()), token_lists(encoded),
                    ],
                    ["id", "part", "row", "n_tokens", "tokens"],
                )
                row += len(encoded)

    kind = docs.schema[id_column].dataType.simpleString()
    ordered = docs.select(id_column, text_column).repartitionByRange(F.col(id_column)).sortWithinPartitions(id_column)
    files = map_batches(ordered, encode, f"id {kind}, part int, row long, n_tokens long, tokens array<int>")
    files.withColumnRenamed("id", id_column).write.options(**FILE_OPTIONS).parquet(path)


def _checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column(2)
        ids, ends = lists.values.to_numpy(zero_copy_only=False).astype("<u4"), lists.offsets.to_numpy()
        sums = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sums, pa.int64())], ["part", "row", "ids_crc32"])


def token_index(files: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Where each document starts in the sequence of all tokens, from the files' lengths alone.

    Returns (id, part, row, start, n_tokens). Only the totals of the files are gathered.
    """
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("first"))
    inside = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1))
    placed = files.select(id_column, "part", "row", "n_tokens", F.coalesce(inside, F.lit(0)).alias("inside"))
    return placed.join(starts, "part").select(id_column, "part", "row", (F.col("first") + F.col("inside")).alias("start"), "n_tokens")


def run_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the token files of all documents, read them back and return each document's place and checksum."""
    path = new_run_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file("word_bpe_49k.json"), 2, path)
    files = spark.read.parquet(path)
    sums = map_batches(files.select("part", "row", "tokens"), _checksum, "part int, row long, ids_crc32 long")
    return token_index(files).join(sums, ["part", "row"]).select("doc_id", "start", "n_tokens", "ids_crc32")
