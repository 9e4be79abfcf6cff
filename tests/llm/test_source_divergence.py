"""The differences between sources, against a plain count over small made-up documents."""

import random
import re
from collections import Counter, defaultdict

import pytest

from crease.llm import source_divergence as sd

_SCHEMA = "text string, lang string, source string, term string, n int"


def _expected(rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    in_docs, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in ([value or "" for value in row[:3]] for row in rows):
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.translate(lower))
        groups.add((lang, source))
        in_docs[lang].update(set(words))
        for group in (source, None):
            counts[lang, group].update(words)
    found = set()
    for lang in {lang for lang, _ in groups}:
        terms = [term for term, n in in_docs[lang].items() if n >= sd.MIN_DOCUMENTS]
        sources = [source for of, source in groups if of == lang]
        p = {}
        for group in (*sources, None):
            count = counts[lang, group]
            total = sum(count[term] for term in terms) + 2 * len(terms)
            p[group] = {term: 1 + 10**9 * (count[term] + 2) // total for term in terms}
        for source in sources:
            pairs = [(other, sum((p[source][t] - p[other][t]) ** 2 // (p[source][t] + p[other][t]) for t in terms)) for other in sources if other != source]
            telling = [(t, (p[source][t] - p[None][t]) ** 2 // (p[source][t] + p[None][t])) for t in terms if counts[lang, source][t] and p[source][t] > p[None][t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", telling, 10)):
                ranked = sorted(items, key=lambda item: (-item[1], item[0].encode()))[:most]
                found |= {(lang, source, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
    return found


def _documents(n, n_sources):
    draw = random.Random(n_sources)
    words = [f"{a}{b}" for a in "abcdeéß語" for b in ("", "x", "Y", "Ñ", "zz", "q")]
    rows = [
        (" ".join(draw.choice(words) * draw.choice((1, 1, 2)) + draw.choice(("", ",", "7")) for _ in range(draw.randint(0, 12))),
         draw.choice(("en", "en", "de", "", None)), f"s{draw.randrange(n_sources)}", "own column", 1)
        for _ in range(n)
    ]
    # repeated rows, null columns, a source without terms and a language of two documents
    return rows + rows[:20] + [(None, "en", None, None, None), ("1 2", "en", "numbers", None, None), ("only here", "xx", "a", "t", 1), ("here", "xx", "b", "t", 1)]


@pytest.mark.parametrize("n_sources,stretch", [(3, 2048), (70, 2048), (70, 32)])
def test_equals_a_plain_count(spark, monkeypatch, n_sources, stretch):
    monkeypatch.setattr(sd, "STRETCH", stretch)
    monkeypatch.setattr(sd, "BLOCK_COUNTS", 200 if stretch == 32 else 200_000)
    rows = _documents(400, n_sources)
    found = [tuple(row) for row in sd.source_divergence(spark.createDataFrame(rows, _SCHEMA)).collect()]
    assert len(found) == len(set(found))
    assert set(found) == _expected(rows)


def test_empty_table(spark):
    assert sd.source_divergence(spark.createDataFrame([], _SCHEMA)).collect() == []
