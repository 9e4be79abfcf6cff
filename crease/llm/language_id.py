"""Language identification by known words first, then ever shorter character n-grams.

The model holds, for each language, the log frequency of its common words and of the
character n-grams of its words. A word of a text counts with its own frequencies when the
model knows it; otherwise the longest n-grams of which the model knows any decide.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.common import kept_in_worker, map_batches, store

UNKNOWN = "und"
LONGEST_GRAM = 4
#: Documents of each language that the model learns from, at most about this many, so that rare languages are learnt too.
TRAINING_DOCUMENTS = 500
#: Words and n-grams that the model keeps. Each language has an equal share: its most frequent ones.
KNOWN_WORDS, KNOWN_GRAMS = 50_000, 50_000
#: Memory for the scores of words that a worker has met.
REMEMBERED_BYTES = 64_000_000


def clean_word(token: str) -> str:
    """The letters of a token in lower case; what isn't a letter carries no language."""
    return token.lower() if token.isalpha() else "".join(filter(str.isalpha, token)).lower()


def grams(word: str, size: int) -> list[str]:
    """Character n-grams of a word with its ends marked; single letters have no marks."""
    padded = f"^{word}$" if size > 1 else word
    return [padded[i : i + size] for i in range(len(padded) - size + 1)]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (size 0) and n-grams per language, added up batch by batch."""
    for batch in batches:
        words: Counter = Counter()
        for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words.update((lang, word) for word in map(clean_word, (text or "").split()) if word)
        found: Counter = Counter()
        for (lang, word), n in words.items():
            found[lang, 0, word] += n
            for size in range(1, LONGEST_GRAM + 1):
                for gram in grams(word, size):
                    found[lang, size, gram] += n
        lang, size, term = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(size, pa.int32()), pa.array(term, pa.string()), pa.array(found.values(), pa.int64())],
            ["lang", "size", "term", "n"],
        )


@dataclass
class LanguageModel:
    """Log frequencies by language of the known terms of each size; size 0 holds whole words."""

    languages: list[str]
    terms: list[dict[str, tuple[float, ...]]]

    def score_word(self, word: str) -> tuple[float, ...]:
        """The word's own log frequencies, or the mean of those of its longest known n-grams."""
        known = self.terms[0].get(word)
        if known:
            return known
        for size in range(LONGEST_GRAM, 0, -1):
            found = list(filter(None, map(self.terms[size].get, grams(word, size))))
            if found:
                return tuple(sum(of_language) / len(found) for of_language in zip(*found))
        return (0.0,) * len(self.languages)


def fit(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from the rows of docs whose text and language are not null.

    Learns from TRAINING_DOCUMENTS rows of each language at most, give or take the chance of an
    even random choice by the text's hash. Without such rows the model knows no language.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(text, lang)
    sizes = dict(sorted(tuple(row) for row in labelled.groupBy(lang).count().collect()))
    languages = list(sizes)
    if not languages:
        return LanguageModel([], [{} for _ in range(LONGEST_GRAM + 1)])
    parts = 10**12
    shares = F.create_map(*(F.lit(x) for name, n in sizes.items() for x in (name, min(parts, parts * TRAINING_DOCUMENTS // n))))
    chosen = labelled.where(F.pmod(F.xxhash64(text), F.lit(parts)) < F.element_at(shares, F.col(lang)))
    counts = map_batches(chosen, _count, "lang string, size int, term string, n long")
    counts = store(counts.groupBy("lang", "size", "term").agg(F.sum("n").alias("n")), "language-terms")
    by_use = Window.partitionBy("lang", F.col("size") == 0).orderBy(F.desc("n"), "size", "term")
    most = F.when(F.col("size") == 0, KNOWN_WORDS // len(languages)).otherwise(KNOWN_GRAMS // len(languages))
    common = counts.withColumn("place", F.row_number().over(by_use)).where(F.col("place") <= most).select("size", "term").distinct()
    of_language = [F.sum(F.when(F.col("lang") == name, F.col("n")).otherwise(0)).alias(f"n{i}") for i, name in enumerate(languages)]
    rows = counts.join(common, ["size", "term"]).groupBy("size", "term").agg(*of_language).collect()
    table: list[dict[str, tuple[float, ...]]] = []
    for size in range(LONGEST_GRAM + 1):
        known = [row for row in rows if row["size"] == size]
        n = np.array([row[2:] for row in known], float).reshape(len(known), len(languages))
        # Scaled to the largest language, so that a term is as unlikely in any language that lacks it.
        total = n.sum(axis=0)
        n = n * (total.max() / np.maximum(total, 1)) + 0.1
        table.append(dict(zip([row["term"] for row in known], map(tuple, np.log(n / (n.sum(axis=0) + 0.1)).tolist()))))
    return LanguageModel(languages, table)


class _Scorer:
    """Scores whole texts, remembering each token's row of scores."""

    def __init__(self, model: LanguageModel) -> None:
        self.model, self.most = model, max(1000, REMEMBERED_BYTES // (8 * (len(model.languages) + 20)))
        self.reset()

    def reset(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((1024, len(self.model.languages) + 1))

    def add(self, token: str) -> None:
        word, row = clean_word(token), len(self.rows)
        if row == len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        if word:
            self.scores[row, :-1], self.scores[row, -1] = self.model.score_word(word), 1
        self.rows[token] = row

    def predict(self, text: str | None) -> tuple[str, float]:
        tokens = (text or "").split()
        for token in set(tokens).difference(self.rows):
            self.add(token)
        total = self.scores[np.fromiter(map(self.rows.__getitem__, tokens), np.int64, len(tokens))].sum(axis=0)
        if len(self.rows) > self.most:
            self.reset()
        if not total[-1] or not self.model.languages:
            return UNKNOWN, 0.0
        chances = np.exp(total[:-1] - total[:-1].max())
        best = int(chances.argmax())
        return self.model.languages[best], float(chances[best] / chances.sum())


def predict(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The language of every whole text, and the model's confidence in it from 0 to 1.

    Returns (id, lang_pred, score), one row per row of docs. Texts that are null or have no
    letters get the language "und" and score 0, as do all texts if the model knows no
    language. Equally likely languages give the first by name. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_in_worker("language identification")  # what other operators kept goes
        scorer = _Scorer(shared.value)
        for batch in batches:
            found = [scorer.predict(text.as_py()) for text in batch.column(1)]
            langs, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["id", "lang", "score"]
            )

    kind = docs.schema[id_column].dataType.simpleString()
    found = map_batches(docs.select(id_column, text_column), label, f"id {kind}, lang string, score double")
    return found.toDF(id_column, "lang_pred", "score")


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a document is kept from training: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_language_id(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, by a model that saw none of the held-out quarter."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = predict(docs, fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
