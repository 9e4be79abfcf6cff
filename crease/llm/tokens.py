"""Fast exact encoding of whole texts with a tokenizer file, for use inside tasks."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from crease.llm.common import kept_in_worker

#: Distinct words whose tokens a worker remembers; beyond it, it starts anew.
REMEMBERED_WORDS = 700_000
#: Longer words seldom come back and are merged anew each time.
REMEMBERED_LENGTH = 12
#: White space other than space and line break; texts with it are encoded as a whole.
_ODD_SPACE = "\t\v\f\r\x1c\x1d\x1e\x1f\x85\xa0                　"
_SPACED_WORDS = re.compile(r"[ \n]*[^ \n]+|[ \n]+\Z").findall
#: Letters that stand for themselves, whatever is next to them.
_LETTERS = "".join(c for c in map(chr, range(0x100)) if c.isalpha() and c not in "ªµº")
#: A word of such letters and the marks after it; an apostrophe may belong to a word.
_PLAIN_WORD = re.compile(rf"( ?[{_LETTERS}]+)([!-&(-/:-@\[-`{{-~]{{0,3}})").fullmatch


def tokenizer_file(name: str) -> str:
    """The content of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


class _KnownWords(dict):
    """The tokens of words; those of a new word are found by find and remembered."""

    def __init__(self, find: Callable[[str], bytes]) -> None:
        self.find = find

    def __missing__(self, word: str) -> bytes:
        tokens = self.find(word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = tokens
        return tokens


class WordwiseEncoder:
    """Encodes texts word by word, remembering each word's tokens.

    Gives the ids of encode(text, add_special_tokens=False). Texts that hold the string of a
    special token are encoded as a whole, as it changes how the text around it is split. Of other
    texts only new words are merged, without the places of tokens that the library keeps for whole
    texts. Holds for tokenizers that split at white space before they merge, as byte-level and
    word-level BPE do.
    """

    def __init__(self, definition: str) -> None:
        self.whole = Tokenizer.from_str(definition)
        special = self.whole.get_added_tokens_decoder()
        self.special = [token.content for token in special.values()]
        self.drops_spaces = not self.whole.encode(" \n", add_special_tokens=False).ids
        self.merge = self.whole.model.tokenize
        self.raw = [i.to_bytes(4, "little") for i in range(max(self.whole.get_vocab().values()) + 1)]
        #: How the tokenizer writes each letter; empty if that depends on the letters around it.
        self.letters = self._written_letters()
        #: The ids of marks after a word; None if the tokenizer doesn't split them from it.
        self.marks: dict[str, bytes | None] = {"": b""}
        # A normalized text may hold a special token that the text itself doesn't.
        self.known = _KnownWords(self._encode_whole if any(token.normalized for token in special.values()) else self._encode_word)

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer merges by itself, as it writes it."""
        normalizer, splitter = self.whole.normalizer, self.whole.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _written_letters(self) -> dict[int, str]:
        written = {letter: "".join(self._pieces(letter)) for letter in _LETTERS}
        if not self.drops_spaces:
            written[" "] = "".join(self._pieces(" a")).removesuffix(written["a"])
        whole = "".join(map(written.__getitem__, _LETTERS))
        as_written = self._pieces(_LETTERS) == [whole] and self._pieces(" " + _LETTERS) == [written.get(" ", "") + whole]
        return str.maketrans(written) if as_written else {}

    def _merged(self, pieces: list[str]) -> bytes:
        return b"".join([self.raw[token.id] for piece in pieces for token in self.merge(piece)])

    def _encode_word(self, word: str) -> bytes:
        plain = self.letters and _PLAIN_WORD(word)
        if plain:
            letters, marks = plain.groups()
            if marks not in self.marks:
                after = self._pieces(marks)
                self.marks[marks] = self._merged(after) if self._pieces("a" + marks) == self._pieces("a") + after else None
            if self.marks[marks] is not None:
                return self._merged([letters.translate(self.letters)]) + self.marks[marks]
        return self._merged(self._pieces(word))

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self.whole.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; of null, none."""
        if not text:
            return b""
        if any(map(text.__contains__, self.special)):
            return self._encode_whole(text)
        if self.drops_spaces:
            words = text.replace("\n", " ").split(" ")
        elif any(space in text for space in (_ODD_SPACE[:8] if text.isascii() else _ODD_SPACE)):
            return self._encode_whole(text)
        elif any(gap in text for gap in ("\0", "  ", " \n", "\n ", "\n\n")):
            words = _SPACED_WORDS(text)
        else:
            words = text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        return b"".join(map(self.known.__getitem__, words))


def shared_encoder(definition: str) -> WordwiseEncoder:
    """This worker's encoder for a tokenizer definition; one is kept between tasks."""
    return kept_in_worker(("encoder", hash(definition)), lambda: WordwiseEncoder(definition))
