"""Benchmark decontamination by winnowed fingerprints.

A text contains a benchmark item's window when it has the same 13 words in a row. Both sides
keep the smallest hash of five words in each stretch of nine, so any 13 shared words share a
kept hash. Only documents that share one are compared on their full windows, which extends
the hits to the exact words covered. Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.common import store

WINDOW_WORDS = 13
GRAM_WORDS = 5
#: Hashes of which the smallest is kept; a window has exactly this many.
STRETCH = WINDOW_WORDS - GRAM_WORDS + 1
#: A document is contaminated if at least one word in so many lies in a benchmark window.
WORDS_PER_HIT = 20
#: Fingerprints of the benchmark that are broadcast at most (16 bytes each); more are shuffled.
BROADCAST_ROWS = 500_000

#: Digits, letters and non-ASCII characters, the most frequent first, which makes the search faster.
_WORD = r"[a-z0-9A-Z\x{80}-\x{10FFFF}]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))


def _folded(text: Column) -> Column:
    """Lower case that doesn't depend on where a letter stands: a final sigma is written as any other."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _gram_hashes(words: Column, size: int) -> Column:
    """Hashes of each `size` words in a row, an empty array if there are fewer."""
    return F.transform(
        F.filter(F.sequence(F.lit(0), F.size(words)), lambda i: i <= F.size(words) - size),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]),
    )


def _least_ahead(hashes: Column, step: int) -> Column:
    return F.transform(hashes, lambda x, i: F.least(x, F.get(hashes, i + step)))


def _fingerprints(table: DataFrame) -> DataFrame:
    """(id, print) for the smallest hashes of each stretch of the words column."""
    hashed = table.select("id", _gram_hashes(F.col("words"), GRAM_WORDS).alias("least"))
    width = 1
    while width < STRETCH:
        step = min(width, STRETCH - width)
        hashed = hashed.withColumn("least", _least_ahead(F.col("least"), step))
        width += step
    return hashed.select("id", F.explode(F.array_distinct("least")).alias("print"))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The words of each document that lie in a window of a benchmark item.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lower-cased. An item
    of fewer words than a window is one window. Returns (id, n_hit, items): the number of
    covered words and the sorted ids of the items found, for documents with a hit only. Rows
    with a null id or text are without words; rows that repeat an id are not told apart.
    """
    texts = docs.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull()).select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    items = benchmark.where(F.col(item_column).isNotNull() & F.col(item_text_column).isNotNull())
    items = items.select(F.col(item_column).alias("id"), _words(F.translate(item_text_column, _UPPER, _LOWER)).alias("words"))
    items = store(items.where(F.size("words") > 0), "benchmark-words")
    short = [row[0] for row in items.where(F.size("words") < WINDOW_WORDS).select(F.size("words")).distinct().collect()]

    long_items = items.where(F.size("words") >= WINDOW_WORDS)
    known = store(_fingerprints(long_items.withColumn("words", F.transform("words", _folded))).select("print").distinct(), "benchmark-prints")
    if known.count() <= BROADCAST_ROWS:
        known = F.broadcast(known)
    lowered = texts.select("id", _words(_folded(F.col("text"))).alias("words"))
    candidates = _fingerprints(lowered).join(known, "print").select("id").distinct()
    for size in short:
        grams = items.where(F.size("words") == size).select(F.xxhash64(*[_folded(F.get("words", F.lit(k))) for k in range(size)]).alias("print"))
        found = lowered.select("id", F.explode(F.array_distinct(_gram_hashes(F.col("words"), size))).alias("print"))
        candidates = candidates.union(found.join(grams.distinct(), "print").select("id")).distinct()
    candidates = store(candidates, "contamination-candidates")

    suspects = texts.join(candidates, "id", "left_semi").select("id", _words(F.translate("text", _UPPER, _LOWER)).alias("words"))
    suspects = store(suspects, "suspect-words")
    hits = None
    for size in [WINDOW_WORDS, *short]:
        of_size = long_items if size == WINDOW_WORDS else items.where(F.size("words") == size)
        windows = of_size.select(F.col("id").alias("item"), F.explode(_gram_hashes(F.col("words"), size)).alias("window"))
        windows = store(windows.groupBy("window").agg(F.collect_set("item").alias("items")), "benchmark-windows")
        found = suspects.select("id", F.posexplode(_gram_hashes(F.col("words"), size)).alias("start", "window"))
        found = found.join(windows, "window").select("id", "start", (F.col("start") + size).alias("end"), "items")
        hits = found if hits is None else hits.union(found)
    before = F.max("end").over(Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1))
    covered = hits.withColumn("new", F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.coalesce(before, F.lit(0)))))
    return covered.groupBy("id").agg(
        F.sum("new").alias("n_hit"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")
    )


def contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """docs with n_words, n_hit, items and contaminated, whatever other columns they have.

    A document is contaminated if one word in 20 or more lies in a benchmark window. Null
    texts have no words and are clean, as are all documents if the benchmark is empty.
    """
    hits = store(benchmark_hits(docs, benchmark, id_column, text_column, item_column, item_text_column), "benchmark-hits")
    hits = hits.select(F.col("id").alias("_hit_id"), F.col("n_hit").alias("_n_hit"), F.col("items").alias("_items"))
    found = docs.join(hits, docs[id_column] == hits["_hit_id"], "left")
    found = found.withColumns({
        "n_words": F.coalesce(F.regexp_count(text_column, F.lit(_WORD)), F.lit(0)).cast("long"),
        "n_hit": F.coalesce("_n_hit", F.lit(0)).cast("long"),
        "items": F.coalesce("_items", F.array().cast(hits.schema["_items"].dataType)),
    }).drop("_hit_id", "_n_hit", "_items")
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words")))


def run_decontamination(spark: SparkSession, root: str) -> DataFrame:
    """How far each document is covered by benchmark items."""
    found = contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"), "contaminated")
