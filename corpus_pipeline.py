"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, root) and returns the documents that it keeps, with the columns
of documents; the last returns the packed pieces. The stages run on what the one before wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.common import rows_without_ids, store
from crease.llm.decontaminate import contamination
from crease.llm.language_id import UNKNOWN, fit, predict
from crease.llm.line_dedup import remove_repeated_lines
from crease.llm.near_dedup import near_duplicates
from crease.llm.packing import cut_documents, pack
from crease.llm.tokens import tokenizer_file

#: Texts whose language is less certain than this are rejected.
MIN_LANGUAGE_SCORE = 0.5


def _without(docs: DataFrame, rejected: DataFrame, label: str) -> DataFrame:
    """docs whose doc_id is not among the rejected ones; rows without an id stay."""
    return rows_without_ids(docs, store(rejected.select(F.col("doc_id").alias("_wanted")).distinct(), label))


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without letters or in no language that the labelled documents teach."""
    found = predict(docs, fit(docs))
    doubtful = (F.col("lang_pred") == UNKNOWN) | (F.col("score") < MIN_LANGUAGE_SCORE)
    return _without(docs, found.where(doubtful), "unknown-language")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Delete later copies of repeated runs of lines; documents left without a line go."""
    kept = remove_repeated_lines(docs, count_column="_n_removed")
    changed = kept.withColumn("n_chars", F.when(F.col("_n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return changed.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return _without(docs, near_duplicates(docs).where(~F.col("kept")), "near-copies")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which one word in 20 or more belongs to a benchmark passage."""
    found = contamination(docs.select("doc_id", "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return _without(docs, found.where("contaminated"), "contaminated")


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return pack(cut_documents(docs, tokenizer_file("byte_bpe_50k.json"), 0))


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under root."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
