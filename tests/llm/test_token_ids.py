"""Token ids and counts against the tokenizers themselves."""

import os
import random

import numpy as np

from tradeflow.llm.token_counts import LONG_SPACE, _encoding, _token_ids, section_token_counts
from tradeflow.llm.token_ids import WordTokenizer

PARTS = ("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|", "|>", " ", "  ", "\n", "\t", "J̌", "İ", "ß", "The",
         "don't", "'S", "é", "\xa0", " ", "\x1c", "\x85", "\x00", "漢字", "😀", "‍", "12", "½", "ﬁ", "-", "_", "ǅ",
         "Σ", "ς", "</w>", "Ⅷ", "K", "﻿", "�")


def _texts(seed, n):
    draw = random.Random(seed)
    for k in range(n):
        if k % 2:
            yield "".join(draw.choices(PARTS, k=draw.randint(0, 9)))
        else:
            points = [draw.randrange(draw.choice((0x250, 0x3000, 0x110000))) for _ in range(draw.randint(1, 10))]
            yield "".join(chr(p) for p in points if not 0xD800 <= p < 0xE000)


def test_word_ids_equal_the_tokenizers():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, words = Tokenizer.from_file(path), WordTokenizer(path)
    texts = list(_texts(1, 8000))
    for text, ids in zip(texts, words.encode([t.encode() for t in texts]), strict=True):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_long_white_space_keeps_its_tokens(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encoding, _ = _encoding(path)
    for text in _texts(2, 300):
        for space in (" " * 12_000, "\n" * 10_001, " \n\xa0" * 5000, " " * 9_999):
            whole = space.join((text, text[::-1], ""))
            assert np.array_equal(_token_ids(encoding, whole), encoding.encode_to_numpy(whole))
    assert LONG_SPACE.search(" " * 10_000)
    texts = [" " * 2_000_000, "a" + "\n" * 1_000_001 + " b", *_texts(3, 200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = {r[0]: r[1] for r in section_token_counts(docs, path).groupBy("doc_id").sum("n_tokens").collect()}
    # Every space is a token of its own; of line breaks, two are one.
    assert counts[0] == 2_000_000
    assert [counts[k] for k in range(2, len(texts))] == [len(encoding.encode_ordinary(t)) for t in texts[2:]]
