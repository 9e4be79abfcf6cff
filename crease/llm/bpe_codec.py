"""Encoding and decoding with a byte-pair tokenizer by guessing tokens and checking the guess.

Merging a word pair by pair is slow. Here the longest known tokens are taken from the left, which
is nearly always right. A sequence of tokens is the true encoding exactly if the merges would
leave each two neighbours apart, so all neighbours of many words are checked at once. Only words
that fail are merged step by step.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from crease.llm.common import kept_in_worker, map_batches
from crease.llm.tokens import tokenizer_file

#: Characters of remembered words; beyond them a worker starts anew.
REMEMBERED_CHARACTERS = 7_000_000
#: Failing words of more characters are merged one by one, as they need many rounds.
LONG_WORD = 100
#: Documents that a worker encodes before it hands them on.
_ROWS = 500


class PairCodec:
    """Encodes whole texts with a BPE tokenizer that drops white space between words.

    Gives the ids of the library's encode(text, add_special_tokens=False). The tokenizer's own
    rules for writing and splitting words are used; the tokens of each word are found here.
    """

    def __init__(self, definition: str) -> None:
        rules = json.loads(definition)
        model, added = rules["model"], rules["added_tokens"]
        tokenizer = Tokenizer.from_str(definition)
        if model["type"] != "BPE" or tokenizer.encode(" \n ", add_special_tokens=False).ids:
            raise ValueError("the tokenizer must be a BPE that drops white space")
        self.normalize, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.end = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        self.special = {token["content"]: token["id"] for token in added}
        self.cut_special = re.compile(f"({'|'.join(map(re.escape, self.special)) or '(?!)'})").split
        self.longest = max(map(len, self.ids))
        #: How long a token with these first two characters can be.
        self.reach: dict[str, int] = {}
        for token in sorted(self.ids, key=len):
            self.reach[token[:2]] = len(token)

        size = max(self.ids.values()) + 1
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        left, right = (np.array([self.ids[pair[side]] for pair in merges], np.int64) for side in (0, 1))
        made = np.array([self.ids[a + b] for a, b in merges], np.int64)
        self.size, self.made, self.ranks = size, made, dict(zip((left * size + right).tolist(), zip(range(len(made)), made.tolist())))
        order = np.argsort(left * size + right)
        self.pairs, self.pair_ranks = (left * size + right)[order], order
        #: For each token the merge that makes it (-1: none) and its two parts.
        self.rank = np.full(size, -1)
        self.left, self.right = np.arange(size), np.arange(size)
        self.rank[made], self.left[made], self.right[made] = np.arange(len(made)), left, right
        whole = self._stay_apart(left, right, np.arange(len(made)))
        #: Tokens that the merges do make of their own text.
        self.sound = np.ones(size, bool)
        for token, a, b, alone in zip(made.tolist(), left.tolist(), right.tolist(), whole.tolist()):
            self.sound[token] = alone and self.sound[a] and self.sound[b]
        self.known: dict[str, bytes] = {}
        self.remembered = 0

    def _pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The place of the merge of a and b among all merges; behind all of them if there is none."""
        if not len(self.pairs):
            return np.full(len(a), len(self.pairs))
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.pair_ranks[at], len(self.pairs))

    def _stay_apart(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """Whether the merges before `limit` (default: all) leave tokens a and b side by side.

        Goes back in time: the later made of the two tokens at the seam is taken apart, and what
        then touches the seam must not have a merge that comes before the one undone. Of equal
        merges the left one comes first.
        """
        a, b = a.copy(), b.copy()
        limit = np.full(len(a), len(self.pairs)) if limit is None else limit.copy()
        apart, open_rows = np.ones(len(a), bool), np.arange(len(a))
        while len(open_rows):
            x, y = a[open_rows], b[open_rows]
            fits = self._pair_rank(x, y) >= limit[open_rows]
            apart[open_rows[~fits]] = False
            undo_left = self.rank[x] > self.rank[y]
            going_on = fits & (np.maximum(self.rank[x], self.rank[y]) >= 0)
            lefts, rights = open_rows[going_on & undo_left], open_rows[going_on & ~undo_left]
            limit[lefts], limit[rights] = self.rank[a[lefts]], self.rank[b[rights]] + 1
            a[lefts], b[rights] = self.right[a[lefts]], self.left[b[rights]]
            open_rows = open_rows[going_on]
        return apart

    def _guess(self, word: str) -> list[int]:
        """The longest known tokens from the left; a word's last token carries the end mark."""
        found, start, n = [], 0, len(word)
        while start < n:
            last = self.ids.get(word[start:] + self.end) if n - start <= self.longest else None
            if last is not None:
                return [*found, last]
            for stop in range(min(n - 1, start + self.reach.get(word[start : start + 2], 1)), start, -1):
                token = self.ids.get(word[start:stop])
                if token is not None:
                    break
            else:
                raise ValueError(f"the tokenizer has no token for {word[start]!r}")
            found.append(token)
            start = stop
        return found

    def _merge(self, word: str) -> list[int]:
        """The tokens of one long word by merging neighbours in order of the merges."""
        tokens = [self.ids[letter] for letter in word[:-1]] + [self.ids[word[-1] + self.end]]
        after, before = [*range(1, len(tokens)), -1], list(range(-1, len(tokens) - 1))
        waiting: list[tuple[int, int, int, int]] = []

        def offer(i: int, j: int) -> None:
            merge = self.ranks.get(tokens[i] * self.size + tokens[j])
            if merge:
                heapq.heappush(waiting, (merge[0], i, tokens[i], tokens[j]))

        for i in range(len(tokens) - 1):
            offer(i, i + 1)
        while waiting:
            _, i, a, b = heapq.heappop(waiting)
            j = after[i]
            if tokens[i] != a or j < 0 or tokens[j] != b:
                continue
            tokens[i], tokens[j], after[i] = self.ranks[a * self.size + b][1], -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
                offer(i, after[i])
            if before[i] >= 0:
                offer(before[i], i)
        return [token for token in tokens if token >= 0]

    def _merge_all(self, words: list[str]) -> list[list[int]]:
        """The tokens of many words: in each round every word makes its first merge wherever it fits."""
        letters = [[*map(self.ids.__getitem__, word[:-1]), self.ids[word[-1] + self.end]] for word in words]
        owner = np.repeat(np.arange(len(words)), [len(found) for found in letters])
        tokens = np.array([token for found in letters for token in found], np.int64)
        none, finished = len(self.pairs), []
        rank = np.append(self._pair_rank(tokens[:-1], tokens[1:]), none)
        rank[:-1][owner[:-1] != owner[1:]] = none
        while len(tokens):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            first = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(owner))))
            done = first == none
            finished.append((owner[done], tokens[done]))
            owner, tokens, rank, first = owner[~done], tokens[~done], rank[~done], first[~done]
            hit = rank == first
            # In a run of equal pairs that overlap, every second one merges, from the left.
            place = np.arange(len(hit))
            hit &= (place - np.maximum.accumulate(np.where(hit, -1, place))) % 2 == 1
            tokens[hit] = self.made[rank[hit]]
            keep = np.append(True, ~hit)[:-1]
            owner, tokens, rank, hit = owner[keep], tokens[keep], rank[keep], hit[keep]
            at = np.flatnonzero(hit | np.append(hit[1:], False))
            after = np.minimum(at + 1, len(tokens) - 1)
            rank[at] = np.where((owner[after] == owner[at]) & (after > at), self._pair_rank(tokens[at], tokens[after]), none)
        owner, tokens = (np.concatenate(column) for column in zip(*finished))
        order = np.argsort(owner, kind="stable")
        ends = np.cumsum(np.bincount(owner, minlength=len(words)))[:-1]
        return [found.tolist() for found in np.split(tokens[order], ends)]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """The tokens of each word: guessed, checked all at once, and merged only if wrong."""
        guesses = [self._guess(word) for word in words]
        ends = np.cumsum([len(guess) for guess in guesses], dtype=np.int64)
        tokens = np.array([token for guess in guesses for token in guess], np.int64)
        wrong = ~self.sound[tokens]
        seam = np.ones(len(tokens), bool)
        seam[ends - 1] = False
        first = np.flatnonzero(seam)
        wrong[first] |= ~self._stay_apart(tokens[first], tokens[first + 1])
        failed = np.unique(np.searchsorted(ends, np.flatnonzero(wrong), side="right")).tolist()
        short = [i for i in failed if len(words[i]) <= LONG_WORD]
        for i, merged in zip(short, self._merge_all([words[i] for i in short]) if short else ()):
            guesses[i] = merged
        for i in set(failed).difference(short):
            guesses[i] = self._merge(words[i])
        return guesses

    def _words(self, pieces: list[str]) -> list[list[str]]:
        """The words of pieces without white space, found for all of them at once."""
        text = self.normalize(" ".join(pieces))
        found: list[list[str]] = [[] for _ in pieces]
        ends, i = np.cumsum([len(piece) + 1 for piece in text.split(" ")]).tolist(), 0
        for word, (start, _) in self.split(text):
            while start >= ends[i]:
                i += 1
            found[i].append(word)
        return found

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of pieces of text that have no space in them."""
        plain, rest = [], []
        for piece in pieces:
            (plain if len(piece.split()) == 1 and not any(map(piece.__contains__, self.special)) else rest).append(piece)
        split = dict(zip(plain, self._words(plain)))
        for piece in rest:
            split[piece] = []
            for part in self.cut_special(piece):
                split[piece] += [part] if part in self.special else [word for word, _ in self.split(self.normalize(part))]
        words = list({word for found in split.values() for word in found}.difference(self.special))
        ids = dict(zip(words, [np.array(tokens, "<u4").tobytes() for tokens in self.encode_words(words)]))
        ids |= {mark: np.array([token], "<u4").tobytes() for mark, token in self.special.items()}
        self.known.update((piece, b"".join(map(ids.__getitem__, found))) for piece, found in split.items())
        self.remembered += sum(map(len, pieces))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; of null, none."""
        pieces = [(text or "").replace("\n", " ").split(" ") for text in texts]
        new = set().union(*pieces).difference(self.known)
        if new and self.remembered > REMEMBERED_CHARACTERS:
            self.known.clear()
            self.remembered, new = 0, set().union(*pieces)
        if new:
            self._learn(list(new))
        return [b"".join(map(self.known.__getitem__, found)) for found in pieces]


def encode_texts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, tokens) for every whole text, tokens being an array of ids; a null text has none.

    `tokenizer` is the content of a tokenizer file. Rows are taken as they are, whatever their
    ids; other columns are ignored. Strings of special tokens in a text become these tokens.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = kept_in_worker(("codec", hash(definition.value)), lambda: PairCodec(definition.value))
        for whole in batches:
            for first in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(first, _ROWS)
                encoded = codec.encode(batch.column(1).to_pylist())
                ends = pa.array(np.cumsum([0, *map(len, encoded)]) // 4, pa.int32())
                tokens = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(encoded), "<i4")))
                yield pa.RecordBatch.from_arrays([batch.column(0), tokens], ["id", "tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    return map_batches(docs.select(id_column, text_column), encode, f"id {kind}, tokens array<int>").withColumnRenamed("id", id_column)


def decode_tokens(encoded: DataFrame, tokenizer: str, id_column: str = "doc_id", tokens_column: str = "tokens") -> DataFrame:
    """(id, tokens, text): the text of each array of ids, special tokens included.

    Like the library for a file without a decoder of its own, the tokens are joined by spaces.
    """
    if json.loads(tokenizer).get("decoder"):
        raise ValueError("the tokenizer must have no decoder of its own")
    definition = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Tokenizer.from_str(definition.value).get_vocab(with_added_tokens=True)
        tokens = np.full(max(names.values()) + 1, "", object)
        tokens[list(names.values())] = list(names)
        vocabulary = pa.array(tokens, pa.string())
        for whole in batches:
            for first in range(0, whole.num_rows, _ROWS):
                batch = whole.slice(first, _ROWS)
                lists = batch.column(1)
                lengths = np.append(0, pc.list_value_length(lists).to_numpy(zero_copy_only=False).cumsum())
                words = pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), vocabulary.take(lists.flatten()))
                yield pa.RecordBatch.from_arrays([batch.column(0), lists, pc.binary_join(words, " ")], ["id", "tokens", "text"])

    kind = encoded.schema[id_column].dataType.simpleString()
    chosen = encoded.select(id_column, F.coalesce(tokens_column, F.array().cast("array<int>")))
    return map_batches(chosen, decode, f"id {kind}, tokens array<int>, text string").withColumnRenamed("id", id_column)


def run_bpe_codec(spark: SparkSession, root: str) -> DataFrame:
    """Checksums of every document's ids and of the text that they decode to."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    decoded = decode_tokens(encode_texts(spark.read.parquet(f"{root}/documents.parquet"), tokenizer), tokenizer)
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("tokens").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
