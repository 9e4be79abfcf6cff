"""How far the sources of a language differ in their words, and which words set a source apart.

The counts form one matrix per language, sources by terms, which is mostly zeros. It is cut into
blocks of terms, one task each. A block is held as a K-squared quadtree: a quadrant is split into
K * K parts until it is all zero or a single count. Two sources are compared by walking their
quadrants together. Where both are all zero, every term adds the same amount, so the stretch is
priced by its length; only the counts that are left are looked at one by one.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.common import map_batches, store, supply_package

#: A quadrant has K * K parts.
K = 2
#: Sources that one tree covers, a power of K; more sources are compared tree by tree.
BAND = 32
#: Terms of which the trees are walked at once.
STRETCH = 2048
#: Counts in a block of terms, about.
BLOCK_COUNTS = 200_000
#: A term belongs to a language if so many of its documents have it.
MIN_DOCUMENTS = 10
#: Terms listed for each source.
TOP_TERMS = 10
#: Chances are whole billionths, with this many occurrences added to each term.
UNITS, ADDED = 10**9, 2
#: Counts that a task gathers before it hands them on.
_GATHERED = 400_000

#: A-Z become a-z; all other ASCII characters but a-z part terms.
_TERM_BYTES = bytes(x + 32 if 65 <= x <= 90 else x if 97 <= x <= 122 or x > 127 else 32 for x in range(256))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs) of (text, lang, source), added up within the task."""
    counts: dict = defaultdict(Counter)
    docs: dict = defaultdict(Counter)

    def gathered() -> pa.RecordBatch:
        rows = [(*group, term.decode(), n, docs[group][term]) for group, terms in counts.items() for term, n in terms.items()]
        columns = zip(*rows) if rows else ((), (), (), (), ())
        kinds = (pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["lang", "source", "term", "n", "docs"])

    for batch in batches:
        for text, lang, source in zip(batch.column(0).cast(pa.binary()), batch.column(1), batch.column(2)):
            found = Counter(text.as_py().translate(_TERM_BYTES).split())
            group = lang.as_py(), source.as_py()
            counts[group].update(found)
            docs[group].update(found.keys())
            if len(counts[group]) > _GATHERED or len(found) > _GATHERED:
                yield gathered()
                counts.clear()
                docs.clear()
        if sum(map(len, counts.values())) > _GATHERED:
            yield gathered()
            counts.clear()
            docs.clear()
    yield gathered()


def _chance(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in whole units; decimals keep it exact for any count."""
    n, total, terms = (F.coalesce(c, F.lit(0)).cast("decimal(20,0)") for c in (n, total, terms))
    whole = F.call_function("div", F.lit(UNITS).cast("decimal(10,0)") * (n + F.lit(ADDED)), F.greatest(total + F.lit(ADDED) * terms, F.lit(1)))
    return (whole + 1).cast("long")


def _difference(p, q):
    """The squared difference of two chances over their sum, rounded down."""
    return (p - q) * (p - q) // (p + q)


def _tree(filled: np.ndarray) -> list[np.ndarray]:
    """For each level, from the roots to single counts, which quadrants aren't all zero."""
    levels = [filled]
    while len(levels[-1]) > 1:
        rows, columns = levels[-1].shape
        levels.append(levels[-1].reshape(rows // K, K, columns // K, K).any(axis=(1, 3)))
    return levels[::-1]


def _walk(left: list[np.ndarray], right: list[np.ndarray], same: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of two trees and the columns where at least one of the two has a count."""
    column = np.flatnonzero(left[0][0] | right[0][0])
    a = b = np.zeros(len(column), np.int64)
    parts = np.array([(i, j, k) for i in range(K) for j in range(K) for k in range(K)]).T
    for level in range(1, len(left)):
        a, b, column = ((x[:, None] * K + part).ravel() for x, part in zip((a, b, column), parts))
        keep = left[level][a, column] | right[level][b, column]
        if same:
            keep &= a <= b
        a, b, column = a[keep], b[keep], column[keep]
    if same:
        a, b, column = a[a < b], b[a < b], column[a < b]
    return a, b, column


def _compare_block(table: pa.Table) -> pa.Table:
    """The summed differences of all pairs of sources over one block of terms.

    A source's own row has no term and holds its chance of a term that it lacks.
    """
    lang, source, term, p = (table.column(name).combine_chunks() for name in ("lang", "source", "term", "p"))
    own = term.is_null().to_numpy(zero_copy_only=False)
    p = p.to_numpy(zero_copy_only=False)
    names = source.filter(pa.array(own))
    zero = p[own]
    place = {name: i for i, name in enumerate(names.to_pylist())}
    row = np.array([place[name] for name in source.filter(pa.array(~own)).to_pylist()], np.int64)
    encoded = term.filter(pa.array(~own)).dictionary_encode()
    column, p, n_terms = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), p[~own], len(encoded.dictionary)
    order = np.argsort(column, kind="stable")
    row, column, p = row[order], column[order], p[order]

    bands = range(0, len(zero), BAND)
    sums = {(x, y): np.zeros(BAND * BAND, np.int64) for x in bands for y in bands if x <= y}
    padded = np.concatenate([zero, np.ones(-len(zero) % BAND, np.int64)])
    base = {(x, y): _difference(padded[x : x + BAND, None], padded[None, y : y + BAND]).ravel() for x, y in sums}
    for start in range(0, n_terms, STRETCH):
        of_stretch = slice(*np.searchsorted(column, (start, start + STRETCH)))
        trees, chances = {}, {}
        for x in bands:
            inside = (row[of_stretch] >= x) & (row[of_stretch] < x + BAND)
            at = row[of_stretch][inside] - x, column[of_stretch][inside] - start
            filled = np.zeros((BAND, STRETCH), bool)
            filled[at] = True
            chances[x] = np.repeat(padded[x : x + BAND, None], STRETCH, axis=1)
            chances[x][at] = p[of_stretch][inside]
            trees[x] = _tree(filled)
        for (x, y), total in sums.items():
            a, b, terms = _walk(trees[x], trees[y], x == y)
            pair = a * BAND + b
            extra = _difference(chances[x][a, terms], chances[y][b, terms]) - base[x, y][pair]
            # Sums of a stretch stay below 2**53, so that they are exact as doubles.
            total += np.bincount(pair, extra, BAND * BAND).astype(np.int64)

    found = []
    for (x, y), total in sums.items():
        a, b = np.divmod(np.arange(BAND * BAND), BAND)
        keep = (a + x < b + y) & (b + y < len(zero))
        found.append((a[keep] + x, b[keep] + y, (total + n_terms * base[x, y])[keep]))
    a, b, value = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    return pa.table({"lang": pa.array([lang[0].as_py()] * len(a), pa.string()), "a": names.take(pa.array(a)), "b": names.take(pa.array(b)), "value": value})


def source_divergence(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source") -> DataFrame:
    """Each source beside the other sources of its language, and its most telling terms.

    Terms are runs of letters and non-ASCII characters, with A-Z lower-cased. Null columns read
    as ''. Returns (lang, source, part, item, value, rank): in part "pair" item is another source
    of the language and value how much the two differ over all the language's terms; in part
    "term" item is a term more likely here than in the language, by how much, the first ten only.
    A language without terms has differences of 0. Equal values rank by item.
    """
    spark = docs.sparkSession
    read = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((text_column, "text"), (lang_column, "lang"), (source_column, "source"))])
    counted = map_batches(read, _count_terms, "lang string, source string, term string, n long, docs long")
    of_term = Window.partitionBy("lang", "term")
    counts = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = counts.select(
        "lang", "term", "source", "n", F.sum("n").over(of_term).alias("lang_n"), F.sum("docs").over(of_term).alias("lang_docs"),
        (F.col("source") == F.min("source").over(of_term)).alias("first"),
    )
    counts = store(counts.where(F.col("lang_docs") >= MIN_DOCUMENTS).drop("lang_docs"), "term-counts")

    languages = counts.groupBy("lang").agg(
        F.count_if("first").alias("terms"), F.sum("n").alias("lang_total"), F.ceil(F.count("*") / F.lit(BLOCK_COUNTS)).alias("blocks")
    )
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = read.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    sources = store(sources, "source-totals")

    own = sources.select(
        "lang", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)).cast("int") - 1)).alias("block"), "source",
        F.lit(None).cast("string").alias("term"), _chance(F.lit(0), F.col("total"), F.col("terms")).alias("p"),
    )
    rated = counts.join(sources, ["lang", "source"]).select(
        "lang", F.pmod(F.xxhash64("term"), F.col("blocks")).cast("int").alias("block"), "source", "term",
        _chance(F.col("n"), F.col("total"), F.col("terms")).alias("p"), _chance(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
    )
    supply_package(spark)
    blocks = own.union(rated.drop("q")).groupBy("lang", "block")
    pairs = blocks.applyInArrow(_compare_block, "lang string, a string, b string, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = F.inline(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item"))))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "value", both).select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank"))

    p, q = F.col("p"), F.col("q")
    telling = rated.where(p > q).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
    return pairs.union(telling.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= TOP_TERMS))


def run_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """The differences between the sources of all documents."""
    return source_divergence(spark.read.parquet(f"{root}/documents.parquet"))
