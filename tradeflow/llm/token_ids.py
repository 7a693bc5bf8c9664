"""Token ids of whole texts from a tokenizer file, each distinct word encoded once."""

from __future__ import annotations

import os

import numpy as np

# Words a worker remembers between batches, about 200 bytes each.
REMEMBERED_WORDS = 1_000_000


class WordTokenizer:
    """Encodes texts with a tokenizer that drops white space and never joins
    words across it. As with the tokenizer itself, a special token's name in a
    text stands for that token."""

    def __init__(self, path: str) -> None:
        # One encoding thread per task: Spark runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.word_end[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _forget(self) -> None:
        self.places: dict[bytes, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.starts = np.zeros(1 << 16, np.int64)
        self.used = 0

    def _learn(self, words: list[bytes]) -> None:
        if len(self.places) > REMEMBERED_WORDS:
            self._forget()
        words.sort(key=bytes.isalpha)
        plain = sum(map(bytes.isalpha, words))
        ids, lengths = self._encoded(words[:len(words) - plain], 1)
        for part in range(len(words) - plain, len(words), 50_000):
            more = self._encoded(words[part:part + 50_000], 50)
            ids, lengths = np.concatenate([ids, more[0]]), np.concatenate([lengths, more[1]])
        first, n = len(self.places), len(words)
        ends = np.cumsum(lengths) + self.used
        if first + n + 1 > len(self.starts):
            self.starts = np.resize(self.starts, 2 * (first + n + 1))
        while ends[-1] > len(self.ids):
            self.ids = np.resize(self.ids, 2 * len(self.ids))
        self.ids[self.used:ends[-1]] = ids
        self.starts[first + 1:first + n + 1] = ends
        self.used = int(ends[-1])
        self.places.update(zip(words, range(first, first + n), strict=True))

    def _encoded(self, words: list[bytes], together: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and how many each word has. Words of ASCII letters only have
        one end each, so several can be encoded in one string."""
        lines = [b" ".join(words[k:k + together]).decode() for k in range(0, len(words), together)]
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.uint32), *found])
        if together == 1:
            return ids, np.array([len(x) for x in found], np.int64)
        return ids, np.diff(np.flatnonzero(self.word_end[ids]), prepend=-1)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each UTF-8 text."""
        split = [_folded(text).split() for text in texts]
        unknown = list({word for words in split for word in words if word not in self.places})
        if unknown:
            known = len(self.places)
            self._learn(unknown)
            if len(self.places) < known + len(unknown):  # it forgot what this batch had found
                rest = {word for words in split for word in words} - self.places.keys()
                if rest:
                    self._learn(list(rest))
        return [self._gather(words) for words in split]

    def _gather(self, words: list[bytes]) -> np.ndarray:
        place = np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))
        begin = self.starts[place]
        lengths = self.starts[place + 1] - begin
        shift = np.repeat(begin - (np.cumsum(lengths) - lengths), lengths)
        return self.ids[shift + np.arange(len(shift))]


def _folded(text: bytes) -> bytes:
    """The text in lower case where that leaves its ids alone, so that fewer
    words are distinct. Other letters may compose with accents before the
    tokenizer lowers them, and special tokens' names keep their case."""
    return text.lower() if text.isascii() and b"<|" not in text else text


_loaded: dict[str, WordTokenizer] = {}


def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for this file, kept between tasks."""
    if path not in _loaded:
        _loaded[path] = WordTokenizer(path)
    return _loaded[path]
