"""The corpus operators against brute force, on made-up rows with nulls, copies and odd texts."""

import hashlib
import random
import re
import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from crease.llm import (
    common,
    decontaminate,
    embedding_dedup,
    language_id,
    line_dedup,
    near_dedup,
    packing,
    personal_data,
    substring_dedup,
    token_files,
)
from crease.llm.tokens import tokenizer_file

SCHEMA = "doc_id long, text string, lang string, id string, name string, line int"


def _texts():
    """Made-up prose: copies, edited copies, shared passages, blank, null and very long texts."""
    chance = random.Random(5)
    words = ["".join(chance.choices("abcdeé", k=chance.randint(2, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(chance.choices(words, k=n))

    passage, texts = prose(60), [None, "", " \n\t ", "?!", "one", "Two words", "x" * 70, "\n" * 90, prose(30_000)]
    for _ in range(25):
        lines = [prose(chance.randint(1, 30)) for _ in range(8)]
        texts += ["\n".join(lines), "\n".join([*lines[:5], passage, *lines[5:]])]
    for text in texts[10:22]:
        edited = text.split(" ")
        edited[len(edited) // 2] = "EDITED"
        texts += [text, " ".join(edited)]
    return texts


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, None if i % 7 == 0 else "ab"[i % 2], "clash", None, 3) for i, text in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def _groups(ids, links):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(group[a], group[b])
            changed |= group[a] != least or group[b] != least
            group[a] = group[b] = least
    return group


def _near_groups(texts):
    """Shingle count, group and whether it is kept of each text, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    groups = _groups(sets, links)
    return {i: (len(sets[i]), groups[i], groups[i] == i) for i in sets}


def test_near_duplicates_match_all_pairs(docs, texts):
    found = {row[0]: tuple(row)[1:] for row in near_dedup.near_duplicates(docs).collect()}
    assert found == _near_groups(texts)


@pytest.mark.parametrize("rows", [2_000, 15])
def test_texts_around_the_bound_match_all_pairs(spark, monkeypatch, rows):
    chance = random.Random(8)
    base = [f"w{i}" for i in range(300)]
    texts = {}
    for i in range(120):
        edited = base if i < 60 or i % 3 else texts[i - 50].split()
        places = set(chance.sample(range(300), chance.choice([3, 6, 9, 12]) if i else 14))
        texts[i] = " ".join(f"x{i}-{k}" if k in places else word for k, word in enumerate(edited))
    expected = _near_groups(texts)
    assert 10 < len({group for _, group, _ in expected.values()}) < 110
    monkeypatch.setattr(near_dedup, "BLOCK_ROWS", rows)
    table = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {row[0]: tuple(row)[1:] for row in near_dedup.near_duplicates(table).collect()} == expected


def test_repeated_bytes_match_all_windows(docs, texts, monkeypatch):
    first, expected = {}, {}
    for i, text in texts.items():
        data = (text or "").encode()
        covered = np.zeros(len(data), bool)
        for at in range(len(data) - 49):
            if first.setdefault(data[at : at + 50], i) < i:
                covered[at : at + 50] = True
        expected[i] = (len(data), int((np.diff(covered.astype(int), prepend=0) == 1).sum()), np.frombuffer(data, np.uint8)[~covered].tobytes())
    for most in (100_000, 5):
        monkeypatch.setattr(substring_dedup, "SHARD_ROWS", most)
        found = {row[0]: (row[1], row[2], bytes(row[3])) for row in substring_dedup.remove_repeated_bytes(docs).collect()}
        assert found == expected


def test_repeated_bytes_of_repeated_rows(spark):
    chance = random.Random(4)
    first, second, own = ("".join(chance.choices("abcdefgh", k=n)) for n in (90, 80, 700))
    rows = [(1, f"{first}-{second}"), *[(2, f"{own[:100]}{first}{own[100:]}{second}.")] * 2]
    found = substring_dedup.remove_repeated_bytes(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [(row.n_spans, bytes(row.kept).decode()) for row in found.where("doc_id = 2").collect()] == [(2, f"{own}.")] * 2


def test_repeated_lines(spark):
    boilerplate = "This line of boilerplate is long enough to count as a repeated run of its own."
    rows = [(1, f"a\n{boilerplate}\nb"), (2, f"c\n{boilerplate}\nd"), (3, boilerplate), (4, "a\nb"), (5, None), (6, ""), (None, boilerplate)]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {row.doc_id: row.text for row in found.collect()} == {
        1: rows[0][1], 2: "c\nd", 4: "a\nb", 5: None, 6: "", None: boilerplate,
    }


def test_short_lines_repeat_only_as_a_run(spark):
    run = "\n".join(f"item {i} here" for i in range(8))
    rows = [(1, run), (2, f"x\n{run}\ny"), (3, "item 3 here\nitem 1 here\nitem 7 here\nitem 2 here\nitem 0 here\nitem 5 here")]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {row.doc_id: row.text for row in found.collect()} == {1: run, 2: "x\ny", 3: rows[2][1]}


def test_short_lines_go_if_more_frequent_than_by_chance(spark):
    chance = random.Random(2)
    words = ["yes", "no", "well", "perhaps"]
    rows = [(i, f"{chance.choice(words)}\n\nAll rights reserved.\n{chance.choice(words)} {chance.choice(words)}\ntext {i}") for i in range(60)]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    expected = {i: text if i == 0 else text.replace("All rights reserved.\n", "") for i, text in rows}
    assert {row.doc_id: row.text for row in found.collect()} == expected


def test_short_repeats_do_not_depend_on_the_number_of_documents(spark):
    """Made-up dialogues: a notice that only repeats as a whole, a common phrase of common words, and chance lines."""
    words = [*["you", "thank", "well", "no"] * 3, *(f"word{i}" for i in range(40))]
    found = []
    for n in (100, 5_000):
        chance = random.Random(n)
        rows = []
        for i in range(n):
            lines = [" ".join(chance.choices(words, k=chance.randint(1, 4))) for _ in range(6)]
            lines += ["thank you"] * (chance.random() < 0.16) + ["Terms of use apply."] * (chance.random() < 0.16)
            rows.append((i, "\n".join(lines)))
        left = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
        before, after = (Counter(line for text in texts for line in text.split("\n")) for texts in ((text for _, text in rows), (row.text for row in left)))
        found.append({line for line in before if after[line] < before[line]})
        assert after["Terms of use apply."] == 1
    assert found == [{"Terms of use apply."}] * 2


def test_contamination_matches_all_windows(spark, docs, texts):
    def words(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    items = [(1, " ".join((texts[11] or "").split()[20:60])), (2, "TWO, words!"), (3, None), (4, ""), (10, " ".join(texts[8].split()[500:513])), (None, "one")]
    windows = {}
    for item, text in items:
        found = words(text) if item else []
        size = min(13, len(found))
        for i in range(len(found) - size + 1 if size else 0):
            windows.setdefault(tuple(found[i : i + size]), set()).add(item)
    expected = {}
    for i, text in texts.items():
        own, hit, hits = words(text), set(), set()
        for size in {len(window) for window in windows}:
            for at in range(len(own) - size + 1):
                if (window := tuple(own[at : at + size])) in windows:
                    hit |= set(range(at, at + size))
                    hits |= windows[window]
        expected[i] = (len(own), len(hit), sorted(hits), bool(hit) and 20 * len(hit) >= len(own))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.contamination(docs, benchmark).select("doc_id", "n_words", "n_hit", "items", "contaminated").collect()
    assert {row[0]: tuple(row)[1:] for row in found} == expected
    assert not decontaminate.contamination(docs, benchmark.limit(0)).where("contaminated").count()


def test_embedding_groups(spark):
    chance = np.random.default_rng(3)
    base = chance.normal(size=(6, 8))
    vectors = [base[i % 6] + chance.normal(size=8) * chance.choice([0, 0.05, 0.12]) for i in range(90)]
    rows = [(i, vector.tolist(), i % 2) for i, vector in enumerate(vectors)]
    odd = [(100, None, 1), (101, [0.0] * 8, 1), (102, [float("nan")] * 8, 1), (103, [None] * 8, 1), (104, vectors[0].tolist(), None), (105, [1.0, 2.0], 1), (106, [], 1)]
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    links = [(a, b) for a in range(90) for b in range(90) if a != b and a % 2 == b % 2 and near[a, b]]
    groups = _groups(range(90), links)
    expected = {i: (sum(a == i for a, _ in links), groups[i], groups[i] == i) for i in range(90)} | {row[0]: (0, row[0], True) for row in odd}
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    assert {row[0]: tuple(row)[1:] for row in embedding_dedup.near_duplicate_vectors(table).collect()} == expected


def test_repeated_vector_ids(spark):
    near, far = [1.0, 0.01], [0.0, 1.0]
    rows = [(1, [1.0, 0.0], 0), (5, near, 0), (5, far, 0), (6, [0.01, 1.0], 0), (1, far, 1), (7, [0.0, 2.0], 1), (8, far, 1), (8, far, 1)]
    found = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert sorted(tuple(row)[:3] for row in found.collect()) == [(1, 1, 1), (1, 3, 1), (5, 1, 1), (5, 1, 5), (6, 1, 5), (7, 3, 1), (8, 3, 1), (8, 3, 1)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_tokens_equal_those_of_whole_texts(spark, texts, name):
    more = ["a  b", " lead", "tab\t x \n\n y", "nb\xa0 sp", "it's 12,345!", "é ́x", "İ ẞ", "a\x1c b", "end \n", "a  <|endoftext|> b<|endoftext|>c", "<|endoftext|>"]
    every = {i: text or "" for i, text in enumerate([*texts.values(), *more])}
    path = f"{spark.sparkContext.getCheckpointDir()}/tokens-{name}"
    token_files.write_token_files(spark.createDataFrame(list(every.items()), "doc_id long, text string"), tokenizer_file(name), 2, path)
    whole, start, expected = Tokenizer.from_str(tokenizer_file(name)), 0, []
    for i, text in every.items():
        ids = [*whole.encode(text, add_special_tokens=False).ids, 2]
        expected.append((i, start, ids))
        start += len(ids)
    files = spark.read.parquet(path)
    found = token_files.token_index(files).join(files.select("part", "row", "tokens"), ["part", "row"])
    assert sorted((row.doc_id, row.start, row.tokens) for row in found.collect()) == expected


def test_packed_pieces_fill_sequences(docs, texts):
    pieces = packing.pack(packing.cut_documents(docs, tokenizer_file("byte_bpe_50k.json"), 0)).collect()
    whole, sequences = Tokenizer.from_str(tokenizer_file("byte_bpe_50k.json")), {}
    for i, text in texts.items():
        own = sorted((row for row in pieces if row.doc_id == i), key=lambda row: row.piece)
        assert [token for row in own for token in row.tokens] == [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(row.length == 2048 for row in own[1:])
        assert all(row.ids_crc32 == zlib.crc32(np.array(row.tokens, "<u4").tobytes()) for row in own)
    for row in pieces:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.offset + row.length))
    for places in map(sorted, sequences.values()):
        assert [a for a, _ in places] == [0, *(b for _, b in places[:-1])] and places[-1][1] <= 2048
    assert len(sequences) <= sum(row.length for row in pieces) // 2048 + 2


@pytest.mark.parametrize("least,most", [(1, 2048), (500, 800), (1, 300)])
def test_plan_is_no_longer_than_best_fit(least, most):
    lengths = np.random.default_rng(9).integers(least, most + 1, 20_000).tolist()
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        at = bisect_left(rooms, length)
        room = rooms.pop(at) if at < len(rooms) else 2048
        insort(rooms, room - length)
    assert sum(repeats for _, repeats in packing.plan_sequences(Counter(lengths))) <= len(rooms)


def test_plan_holds_every_piece_once():
    histogram = {2048: 3, 1500: 10, 548: 9, 700: 31, 1: 4, 1023: 2}
    held = dict.fromkeys(histogram, 0)
    for found, repeats in packing.plan_sequences(histogram):
        assert sum(length * n for length, n in found.items()) <= 2048
        for length, n in found.items():
            held[length] += n * repeats
    assert held == histogram and packing.plan_sequences({}) == []


def test_personal_data_is_found_where_it_stands():
    # Made-up addresses and numbers.
    plain = "Ask a.b@mail.example.com, 10.0.0.255 or +1 (234) 555-7890; card 4845 1681 1440 7329, not 300.1.1.1."
    spans = personal_data.plain_spans(plain)
    assert [(personal_data.KINDS[kind], plain[a:b]) for a, kind, b in spans] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.255"), ("phone", "+1 (234) 555-7890"), ("card", "4845 1681 1440 7329"),
    ]
    assert not personal_data.hidden_spans(plain, spans)
    for text, hidden in {
        "write jane.doe (at) example (dot) com now": "jane.doe (at) example (dot) com",
        "é jane at example dot com": "jane at example dot com",
        "or jоe@exаmple.com": "jоe@exаmple.com",
        "or jоe@example.com": "jоe@example.com",
        "jane (dot) doe@example.com": "jane (dot) doe@example.com",
        "call five five five one two three four five six seven": "five five five one two three four five six seven",
    }.items():
        assert [text[a:b] for a, _, b in personal_data.hidden_spans(text, personal_data.plain_spans(text))] == [hidden]
    assert not personal_data.hidden_spans("We met at a polka dot party at nine.", [])


def test_languages_of_held_out_texts(spark, small_root, data_dir):
    found = language_id.run_language_id(spark, f"{data_dir}/sf0.01").where("held_out")
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("lang is not null").select("doc_id", "lang")
    right = found.join(truth, "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert right > 0.98


def test_rare_languages_are_learnt(spark):
    chance = random.Random(6)

    def text(letters):
        return " ".join("".join(chance.choices(letters, k=4)) for _ in range(12))

    rows = [(i, text("abcdefgh"), "common") for i in range(20_000)] + [(-i, text("stuvwxyz"), "rare") for i in range(1, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.predict(docs, language_id.fit(docs)).join(docs, "doc_id")
    assert found.where("lang <> lang_pred").count() == 0


def test_rows_with_ids(spark, monkeypatch):
    docs = spark.range(3000).selectExpr("if(id = 7, null, id) doc_id", "string(id) text")
    ids = spark.range(0, 6000, 3).selectExpr("id _wanted")
    for marks in (2**26, 2**10):
        monkeypatch.setattr(common, "MARKS", marks)
        found = common.rows_with_ids(docs, ids)
        assert sorted(row.doc_id for row in found.collect()) == list(range(0, 3000, 3))
        others = common.rows_without_ids(docs, ids).collect()
        assert {row.doc_id for row in others} == {None, *range(3000)} - {7, *range(0, 3000, 3)} and len(others) == 2000


def _word_chances(texts):
    """Chance of a word after another, straight from the formulas of modified Kneser-Ney smoothing."""
    pairs = Counter()
    for words in texts:
        pairs.update(zip(["", *words], [*words, ""]))
    alone = Counter(word for _, word in pairs)

    def discounts(counts):
        n = [max(1, sum(value == k for value in counts.values())) for k in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        return [0, *(min(k, max(0.1, k - (k + 1) * y * n[k] / n[k - 1])) for k in (1, 2, 3))]

    d1, d2, total = discounts(alone), discounts(pairs), sum(alone.values())
    spare = sum(d1[min(3, n)] for n in alone.values()) / total

    def chance(before, word):
        own = (alone[word] - d1[min(3, alone[word])]) / total + spare / (len(alone) + 1)
        after = {b: n for (a, b), n in pairs.items() if a == before}
        if not after:
            return own
        n, uses = after.get(word, 0), sum(after.values())
        return (n - d2[min(3, n)]) / uses + sum(d2[min(3, k)] for k in after.values()) / uses * own

    return chance, [*alone, "never seen"]
