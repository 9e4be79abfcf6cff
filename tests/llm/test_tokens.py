"""The word encoder against the tokenizer library, on made-up words."""

import random
from types import SimpleNamespace

import numpy as np
import pytest
from tokenizers import Tokenizer

from crease.llm import tokens

NAMES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def _ids(tokenizer, text):
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("name", NAMES)
def test_words_of_letters_and_marks(name):
    chance = random.Random(3)
    characters = "".join(map(chr, range(33, 127))) + "éÉßñÿÞªµº×÷\xad́İſ" + "aeinst" * 20 + "''"
    words = ["".join(chance.choices(characters, k=chance.randint(1, 9))) for _ in range(20_000)]
    words += [word + chance.choice(["'s", ".'s", "!?", ",\"", "_", "...", "...."]) for word in ("Été", "it", "x", "NATION") for _ in range(9)]
    encoder, whole = tokens.WordwiseEncoder(tokens.tokenizer_file(name)), Tokenizer.from_str(tokens.tokenizer_file(name))
    for i in range(0, len(words), 50):
        text = chance.choice(["", " ", "\n", "\0"]) + chance.choice([" ", "\n", "  ", "\0 "]).join(words[i : i + 50]) + chance.choice(["", " ", "\n"])
        assert encoder.encode(text) == _ids(whole, text), text


@pytest.mark.parametrize("name", NAMES)
def test_plain_words_are_only_merged(name, monkeypatch):
    """Encoding a text also tracks where each token comes from, which takes longer than merging new words."""
    encoder, text = tokens.WordwiseEncoder(tokens.tokenizer_file(name)), "Unheardof wörds, ünseen everr. Befôre"
    expected = _ids(encoder.whole, text)
    monkeypatch.setattr(encoder, "whole", SimpleNamespace(normalizer=encoder.whole.normalizer, pre_tokenizer=encoder.whole.pre_tokenizer))
    assert encoder.encode(text) == expected
