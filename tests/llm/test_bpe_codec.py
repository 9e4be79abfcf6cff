"""The pair codec against the tokenizer library."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from crease.llm.bpe_codec import PairCodec, decode_tokens, encode_texts
from crease.llm.tokens import tokenizer_file

#: Made-up texts with special tokens, all kinds of white space, marks and very long words.
TEXTS = [
    "Hello  world's 123 <|endoftext|>x <|EndOfText|> é", "ΑΣ ΑΣ. İ ß", "\xa0a　b \x1c c\x85d\te\r\nf", "", "  ", None, "a" * 61, "x" * 5000,
    "<|startoftext|><|endoftext|>", "日本語\U0001f600" * 9, "ab" * 1777, "a ́b", "don't can''t I'M", "\x00", "same", "same",
]


@pytest.fixture(scope="module")
def definition():
    return tokenizer_file("word_bpe_49k.json")


def test_ids_and_text_equal_the_library(spark, definition):
    library = Tokenizer.from_str(definition)
    docs = spark.createDataFrame([(i, text, 5) for i, text in enumerate(TEXTS)], "doc_id bigint, text string, tokens int")
    found = {row["doc_id"]: row for row in decode_tokens(encode_texts(docs, definition), definition).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert found[i]["tokens"] == ids, text
        assert found[i]["text"] == library.decode(ids, skip_special_tokens=False), text
    assert decode_tokens(encode_texts(docs.limit(0), definition), definition).count() == 0


def test_random_words_equal_the_library(definition, monkeypatch):
    monkeypatch.setattr("crease.llm.bpe_codec.REMEMBERED_CHARACTERS", 20_000)
    codec, library, draw = PairCodec(definition), Tokenizer.from_str(definition), random.Random(3)
    for letters in ("abcinotherэяжé'<|> 0.", "etaoinshrdlu ", "aab "):
        texts = ["".join(draw.choices(letters, k=draw.randint(1, 60))) for _ in range(5000)]
        for first in range(0, len(texts), 500):
            some = texts[first : first + 500]
            for text, ids in zip(some, codec.encode(some)):
                assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_most_guesses_of_real_words_hold(definition):
    codec, merged = PairCodec(definition), []
    codec._merge_all = lambda words, merge=codec._merge_all: merged.extend(words) or merge(words)
    codec.encode(["the quick brown fox jumps over the lazy dog while everybody watches from the other side of the river"])
    assert len(merged) <= 2


def test_tokenizers_that_keep_spaces_are_refused():
    with pytest.raises(ValueError, match="white space"):
        PairCodec(tokenizer_file("byte_bpe_50k.json"))
