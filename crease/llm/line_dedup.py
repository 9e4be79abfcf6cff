"""Deletion of repeated runs of lines, by prefix doubling over the sequence of line ids.

Each suffix of a document's line sequence gets names for its first 1, 2, 4, ... lines: the
name of twice as many lines is made from the names of the two halves. From these follows the
name of the shortest prefix that is long enough to count as a repeat. Suffixes that share it
are one interval of the suffix array with that common prefix, so the members after the first
are later copies. Doing the same from the end of the sequence covers the last lines of each
repeat. Overlapping copies join to the maximal repeated runs, which are deleted.

Shorter runs count as repeats too if they are many times more frequent than chance explains and
stand in several documents. The number of places where short runs of as many lines and words
stand, times the frequencies of the run's words in short lines, is how often a run would occur if
words met at random. A line's words count with their frequency in lines of as many words if it is higher. Both numbers grow alike with the table, so its size doesn't change the decision.

Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.llm.common import marked_rows, store

#: Runs of this length never recur by chance; shorter ones are tested. Each line counts its line break.
MIN_CHARACTERS = 60
#: A short run is a repeat if it is this many times more frequent than words that meet at random.
TIMES = 20
#: Documents are dealt into 64 groups by a hash of their id; a short repeat stands in so many groups at least.
SPREAD = 5
#: Words, and single characters of scripts that put no space between words.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_WORD = rf"[{_UNSPACED}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED}]]+"


def _places(docs: DataFrame, id_column: str, text_column: str, longest: int) -> DataFrame:
    """(at, n_lines, name) of the shortest counting run from each line, onwards and backwards."""
    lines = F.split(text_column, "\n")
    ways = [F.struct(F.lit(back).alias("back"), way.alias("lines")) for back, way in ((False, lines), (True, F.reverse(lines)))]
    both = docs.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull())
    both = both.select(F.col(id_column).alias("id"), F.explode(F.array(*ways)).alias("way")).select("id", "way.back", "way.lines")
    both = both.withColumn("level0", F.transform("lines", lambda x: F.struct(F.xxhash64(x).alias("name"), (F.length(x) + 1).alias("size"))))
    top = 0
    while 2 ** (top + 1) <= longest:
        half, last = 2**top, F.col(f"level{top}")

        def double(x: Column, i: Column) -> Column:
            y = F.get(last, i + half)
            return F.when(
                x.isNotNull() & y.isNotNull(),
                F.struct(F.xxhash64(x["name"], y["name"]).alias("name"), (x["size"] + y["size"]).alias("size")),
            )

        top += 1
        both = both.withColumn(f"level{top}", F.transform(last, double))
    both = both.withColumn("run", F.transform("lines", lambda x: F.struct(F.lit(0).alias("n"), F.lit(0).alias("size"), F.lit(0).cast("long").alias("name"))))
    for power in reversed(range(top + 1)):
        level = F.col(f"level{power}")

        def lengthen(run: Column, i: Column) -> Column:
            ahead = F.get(level, i + run["n"])
            return F.when(
                run["size"] + ahead["size"] < longest,
                F.struct((run["n"] + 2**power).alias("n"), (run["size"] + ahead["size"]).alias("size"), F.xxhash64(run["name"], ahead["name"]).alias("name")),
            ).otherwise(run)

        both = both.withColumn("run", F.transform("run", lengthen))

    def close(run: Column, i: Column) -> Column:
        last, n = F.get(F.col("level0"), i + run["n"]), run["n"] + 1
        start = F.when(F.col("back"), F.size("lines") - i - n).otherwise(i)
        return F.when(last.isNotNull(), F.struct(start.alias("line"), n.alias("n_lines"), F.xxhash64(run["name"], last["name"], "back").alias("name")))

    return both.select("id", F.explode(F.filter(F.transform("run", close), lambda x: x.isNotNull())).alias("run")).select(
        F.struct("id", "run.line").alias("at"), "run.n_lines", "run.name"
    )


def _short_places(docs: DataFrame, id_column: str, text_column: str, longest: int) -> DataFrame:
    """(at, n_lines, run) of every run under longest characters whose first and last line aren't blank."""
    texts = docs.where(F.col(id_column).isNotNull() & F.col(text_column).isNotNull())
    lines = F.transform(F.split(text_column, "\n"), lambda x: F.left(x, F.lit(longest)))
    texts = texts.select(F.col(id_column).alias("id"), lines.alias("lines"))

    def ahead(x: Column, i: Column) -> Column:
        onwards = F.concat(F.array_join(F.slice("lines", i + 1, longest), "\n"), F.lit("\n"))
        return F.when((F.length(x) + 1 < longest) & x.rlike(r"\S"), F.struct(i.alias("line"), F.left(onwards, F.lit(longest - 1)).alias("ahead")))

    starts = texts.select("id", F.explode(F.filter(F.transform("lines", ahead), lambda x: x.isNotNull())).alias("start"))
    starts = starts.select(F.struct("id", "start.line").alias("at"), "start.ahead")
    whole = F.length("ahead") - F.length(F.replace("ahead", F.lit("\n"), F.lit("")))
    runs = starts.select("at", "ahead", F.explode(F.sequence(F.lit(1), whole)).alias("n_lines"))
    runs = runs.select("at", "n_lines", F.expr("substring_index(ahead, '\n', n_lines)").alias("run"))
    return runs.where((F.col("n_lines") == 1) | F.substring_index("run", "\n", -1).rlike(r"\S"))


def _short_copies(docs: DataFrame, id_column: str, text_column: str, longest: int) -> DataFrame:
    """(at, n_lines) of the later copies of short runs that are far more frequent than by chance."""
    places = _short_places(docs, id_column, text_column, longest)
    group = F.expr("shiftleft(1L, int(pmod(xxhash64(at.id), 64)))")
    runs = places.groupBy("run", "n_lines").agg(F.count("*").alias("n"), F.min("at").alias("first"), F.bit_count(F.bit_or(group)).alias("spread"))
    runs = store(runs.withColumn("words", F.regexp_extract_all("run", F.lit(_WORD), F.lit(0))), "short-runs")
    words = runs.where("n_lines = 1").select(F.explode("words").alias("word"), F.size("words").alias("n_words"), "n")
    words = words.groupBy("word", "n_words").agg(F.sum("n").alias("uses")).groupBy("word")
    words = words.agg(F.sum("uses").alias("uses"), F.map_from_entries(F.collect_list(F.struct("n_words", "uses"))).alias("uses_alike"))
    words = store(words, "short-line-words")
    all_uses = words.agg(F.sum("uses")).first()[0] or 1
    alike = runs.groupBy("n_lines", F.size("words").alias("n_words")).agg(F.sum("n").alias("alike"))

    repeated = runs.where(F.col("spread") >= SPREAD).select("run", "n_lines", "n", "first", F.size("words").alias("n_words"), F.explode(F.split("run", "\n")).alias("line"))
    repeated = repeated.withColumn("line", F.regexp_extract_all("line", F.lit(_WORD), F.lit(0))).withColumn("in_line", F.size("line"))
    repeated = repeated.withColumn("word", F.explode_outer("line")).drop("line").join(words, "word", "left")
    # "thank you" isn't made of words met at random: lines of two words hold them more often than others do.
    all_alike = alike.where("n_lines = 1 AND n_words > 1").select(F.col("n_words").alias("in_line"), (F.col("alike") * F.col("n_words")).alias("all_alike"))
    repeated = repeated.join(F.broadcast(all_alike), "in_line", "left")
    share = F.greatest(F.col("uses") / all_uses, F.try_element_at("uses_alike", "in_line") / F.col("all_alike"))
    repeated = repeated.groupBy("run", "n_lines", "n", "first", "n_words").agg(F.sum(F.coalesce(F.log(share), F.lit(0.0))).alias("log_chance"))
    log_times = F.log(F.col("n") / F.col("alike")) - F.col("log_chance")
    repeated = repeated.join(F.broadcast(alike), ["n_lines", "n_words"]).where(log_times >= F.log(F.lit(TIMES)))
    repeated = store(repeated.select("run", "n_lines", "first"), "short-repeats")

    # A run around a line that is a repeat by itself says nothing about its other lines.
    alone = repeated.where("n_lines = 1").select(F.col("run").alias("line"))
    around = repeated.where("n_lines > 1").select("run", F.explode(F.split("run", "\n")).alias("line")).join(alone, "line").select("run")
    return places.join(repeated.join(around, "run", "left_anti").select("run", "first"), "run").where("first < at").select("at", "n_lines")


def repeated_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_characters: int = MIN_CHARACTERS) -> DataFrame:
    """The maximal runs of lines of each document that are later copies.

    Returns (id, runs): runs is an array of (line, n_lines) in order, lines counting from 0.
    A line belongs to one if it lies in a run of lines that also starts at an earlier place: in
    a document with a smaller id, or further up in the same one. Runs under min_characters
    count if they stand in several documents and are far more frequent than chance explains; blank lines alone don't. Rows whose id or text is null have no lines. Rows that repeat an id and text are one.
    """
    places = _places(docs, id_column, text_column, min_characters)
    names = places.groupBy("name").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    names = store(names.where("first < last").select("name", "first"), "line-names")
    copies = places.join(names, "name").where("first < at").select("at", "n_lines")
    copies = copies.union(_short_copies(docs, id_column, text_column, min_characters))
    lines = copies.select("at.id", F.explode(F.expr("sequence(at.line, at.line + n_lines - 1)")).alias("line")).distinct()
    in_order = Window.partitionBy("id").orderBy("line")
    runs = lines.withColumn("run", F.col("line") - F.row_number().over(in_order)).groupBy("id", "run")
    runs = runs.agg(F.min("line").alias("line"), F.count("*").cast("int").alias("n_lines"))
    return runs.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("line", "n_lines"))).alias("runs"))


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_characters: int = MIN_CHARACTERS,
                          count_column: str = "n_removed_lines") -> DataFrame:
    """docs without the lines that repeat earlier ones, plus count_column, the number of these lines.

    Documents that lose every line are left out; a null text stays null, an empty one empty.
    All other columns and rows stay as they are, whatever their names.
    """
    runs = store(repeated_runs(docs, id_column, text_column, min_characters), "line-runs")
    runs = runs.select(F.col("id").alias("_run_id"), F.col("runs").alias("_runs"))
    marked = marked_rows(docs, runs.select(F.col("_run_id").alias("_wanted")), id_column)
    unchanged = marked.where("NOT _marked").select(*docs.columns).withColumn(count_column, F.lit(0))
    found = marked.where("_marked").drop("_marked").join(runs, F.col(id_column) == F.col("_run_id"), "left")
    lines, copies = F.split(text_column, "\n"), F.col("_runs")

    def kept_before(run: Column, i: Column) -> Column:
        before = F.get(copies, i - 1)
        start = F.when(i > 0, before["line"] + before["n_lines"]).otherwise(0)
        return F.slice(lines, start + 1, run["line"] - start)

    last = F.element_at(copies, -1)
    tail = F.slice(lines, last["line"] + last["n_lines"] + 1, F.size(lines))
    kept = F.concat(F.flatten(F.transform(copies, kept_before)), tail)
    removed = F.aggregate(copies, F.lit(0), lambda n, run: n + run["n_lines"])
    found = found.withColumn(count_column, F.coalesce(removed, F.lit(0)))
    found = found.where(F.col("_runs").isNull() | (F.col(count_column) < F.size(lines)))
    found = found.withColumn(text_column, F.when(copies.isNull(), F.col(text_column)).otherwise(F.array_join(kept, "\n")))
    return unchanged.unionByName(found.drop("_run_id", "_runs"))


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """All documents without repeated runs of lines."""
    return remove_repeated_lines(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", "text", "n_removed_lines")
