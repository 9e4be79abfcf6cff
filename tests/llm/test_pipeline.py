"""The chained corpus stages over a few made-up documents with nulls, repeated rows and clashing columns."""

import os

import corpus_pipeline
from crease.llm import decontaminate

#: Made-up prose in two languages to learn from; each number gives other words.
_EN = "the river runs under an old stone bridge and children watch boats number {0} drifting slowly towards town {0}a {0}b"
_DE = "der fluss läuft unter einer alten brücke und kinder sehen boote nummer {0} langsam zur stadt treiben {0}a {0}b"
_PASSAGE = "which of these planets has rings made of ice and rock that anyone can see from earth"
_LINE = "This very long closing line stands below each of these two documents, word for word the same."


def _documents():
    rows = [(i, (_EN if i % 2 else _DE).format(i), "en" if i % 2 else "de") for i in range(1, 61)]
    rows += [(100, _EN.format(7) + " again", "en"), (101, _PASSAGE, "en"), (102, "12 34 %%", "en"), (103, None, "en"), (104, "", "de")]
    rows += [(105, _EN.format(205) + "\n" + _LINE, "en"), (106, _EN.format(206) + "\n" + _LINE, "en"), (107, _LINE, None), (None, _EN.format(300), "en")]
    return [(doc_id, text, lang, "web", len(text or ""), "own", 5, 6) for doc_id, text, lang in rows]


def test_each_stage_keeps_clean_documents(spark, scratch_dir):
    schema = "doc_id bigint, text string, lang string, source string, n_chars int, items string, n_hit int, n_removed_lines int"
    docs = spark.createDataFrame(_documents(), schema)
    spark.createDataFrame([("q1", _PASSAGE.upper())], "item_id string, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    ids, kept = {row["doc_id"] for row in docs.collect()}, docs
    gone = {"language identification": {102, 103, 104}, "line deduplication": {107}, "near-duplicate removal": {100}, "benchmark decontamination": {101}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch_dir)
        assert kept.columns == docs.columns
        rows = kept.collect()
        ids -= gone[name]
        assert {row["doc_id"] for row in rows} == ids, name
        assert {tuple(row)[5:] for row in rows} == {("own", 5, 6)}
    texts = {row["doc_id"]: (row["text"], row["n_chars"]) for row in rows}
    assert texts[105][0].endswith(_LINE) and texts[106] == (_EN.format(206), len(_EN.format(206)))
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, scratch_dir)
    assert {row["doc_id"] for row in packed.select("doc_id").collect()} == ids


def test_a_final_sigma_hides_no_passage(spark):
    words = "ΑΛΦΑΣ ΒΗΤΑΣ ΓΑΜΑΣ ΔΕΛΤΑΣ ΕΝΑΣ ΖΗΤΑΣ ΗΤΑΣ ΘΗΤΑΣ ΙΩΤΑΣ ΚΑΠΑΣ ΛΑΜΔΑΣ ΜΙΣ ΝΙΣ ΞΙΣ"
    docs = spark.createDataFrame([(1, words.replace(" ", "-")), (2, words.replace(" ", "'"))], "doc_id bigint, text string")
    found = decontaminate.contamination(docs, spark.createDataFrame([("a", words)], "item_id string, text string"))
    assert {(row["doc_id"], row["n_hit"]) for row in found.collect()} == {(1, 14), (2, 14)}
