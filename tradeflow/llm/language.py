"""Language identification by a bidirectional gated recurrent network over bytes.

Texts are cut into windows. One network reads a window forwards and one
backwards; from both states every byte gets a probability for each language,
and a document's probability is the mean over its bytes. Training is plain
backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.llm.words import slices, text_bytes

# Training takes at most this many documents of a language, and of each an
# excerpt of at most so many characters from a place that its id decides.
TRAINING_DOCUMENTS = 400
EXCERPT = 1000
HIDDEN = 8
WINDOW = 64
TRAINING_WINDOW = 40
STEPS = 300
BATCH = 256
LANES = 1024  # windows read side by side
PADDING = 256  # a byte value of its own; it leaves the state as it is
UNKNOWN = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteReader:
    """One direction. Weights are stacked for the gates z (keep) and r (reset)
    and the new value."""

    def __init__(self, random: np.random.Generator) -> None:
        self.bytes = random.normal(0, 0.3, (3, PADDING + 1, HIDDEN)).astype(np.float32)
        self.state = random.normal(0, 0.3, (3, HIDDEN, HIDDEN)).astype(np.float32)
        self.hold()

    def hold(self) -> None:
        self.bytes[0, PADDING] = 30.0

    def read(self, x: np.ndarray, kept: list | None = None) -> np.ndarray:
        """States after each step of x (steps, lanes). kept gets what back() needs."""
        h = np.zeros((x.shape[1], HIDDEN), np.float32)
        states = np.empty((*x.shape, HIDDEN), np.float32)
        for t, symbols in enumerate(x):
            given = np.take(self.bytes, symbols, axis=1, mode="clip")
            own = np.matmul(h, self.state)
            given[:2] += own[:2]
            z, r = _sigmoid(given[:2])
            new = np.tanh(given[2] + r * own[2])
            if kept is not None:
                kept.append((h, z, r, new, own[2]))
            h = np.subtract(h, new, out=states[t])
            h *= z
            h += new
        return states

    def back(self, x: np.ndarray, kept: list, outer: np.ndarray) -> list[np.ndarray]:
        """Gradients of (bytes, state) for gradients of the states."""
        of_given = np.empty((3, *x.shape, HIDDEN), np.float32)
        of_state = np.zeros_like(self.state)
        later = np.zeros_like(outer[0])
        for t in range(len(x) - 1, -1, -1):
            h, z, r, new, own = kept[t]
            g = outer[t] + later
            of_new = g * (1 - z) * (1 - new**2)
            of_given[:, t] = g * (h - new) * z * (1 - z), of_new * own * r * (1 - r), of_new
            hidden = np.stack([of_given[0, t], of_given[1, t], of_new * r])
            of_state += np.matmul(h.T, hidden)
            later = g * z + np.matmul(hidden, self.state.transpose(0, 2, 1)).sum(axis=0)
        order = np.argsort(x, axis=None, kind="stable")
        symbols, first = np.unique(x.ravel()[order], return_index=True)
        of_bytes = np.zeros_like(self.bytes)
        of_bytes[:, symbols] = np.add.reduceat(of_given.reshape(3, -1, HIDDEN)[:, order], first, axis=1)
        return [of_bytes, of_state]


class LanguageNetwork:
    """Labels every byte of a window; languages are numbers from 0."""

    def __init__(self, languages: int, seed: int = 5) -> None:
        random = np.random.default_rng(seed)
        self.readers = (ByteReader(random), ByteReader(random))
        self.out = random.normal(0, 0.3, (2 * HIDDEN, languages)).astype(np.float32)
        self.bias = np.zeros(languages, np.float32)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """(steps, lanes, languages) for bytes x (steps, lanes)."""
        scores = self.readers[0].read(x) @ self.out[:HIDDEN]
        scores += self.readers[1].read(x[::-1])[::-1] @ self.out[HIDDEN:]
        return self._softmax(scores + self.bias)

    @staticmethod
    def _softmax(scores: np.ndarray) -> np.ndarray:
        # States lie within 1, so scores stay far from overflow.
        odds = np.exp(scores)
        return odds / (odds @ np.ones((scores.shape[-1], 1), scores.dtype))

    def gradients(self, x: np.ndarray, language: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over all bytes but padding, and its gradients in
        the order of weights()."""
        ahead, behind = [], []
        states = np.concatenate([self.readers[0].read(x, ahead), self.readers[1].read(x[::-1], behind)[::-1]], axis=2)
        p = self._softmax(states @ self.out + self.bias)
        real = (x != PADDING)[:, :, None]
        lanes = np.arange(x.shape[1])
        loss = -float((np.log(p[:, lanes, language] + 1e-9) * real[:, :, 0]).sum() / real.sum())
        p[:, lanes, language] -= 1
        p *= real / np.float32(real.sum())
        inner = p @ self.out.T
        of_out = np.tensordot(states, p, axes=([0, 1], [0, 1]))
        return loss, [*self.readers[0].back(x, ahead, inner[:, :, :HIDDEN]),
                      *self.readers[1].back(x[::-1], behind, inner[::-1, :, HIDDEN:]), of_out, p.sum(axis=(0, 1))]

    def weights(self) -> list[np.ndarray]:
        return [self.readers[0].bytes, self.readers[0].state, self.readers[1].bytes, self.readers[1].state,
                self.out, self.bias]

    def train(self, texts: list[bytes], language: np.ndarray, steps: int = STEPS, seed: int = 6) -> None:
        """Adam over random windows; every language is drawn equally often.
        Some windows are short and some start with their text."""
        random = np.random.default_rng(seed)
        by_language = [np.flatnonzero(language == k) for k in range(len(self.bias))]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights()]
        for step in range(1, steps + 1):
            wanted = random.integers(0, len(by_language), BATCH)
            x = np.full((TRAINING_WINDOW, BATCH), PADDING, np.int64)
            for lane, k in enumerate(wanted):
                text = texts[by_language[k][random.integers(len(by_language[k]))]]
                size = TRAINING_WINDOW if lane % 2 else random.integers(4, TRAINING_WINDOW)
                start = random.integers(0, max(1, len(text) - size + 1)) if lane % 4 < 3 else 0
                part = np.frombuffer(text[start:start + size], np.uint8)
                x[:len(part), lane] = part
            _, gradients = self.gradients(x, wanted)
            rate = 0.02 * min(1.0, 2 * (1 - (step - 1) / steps))
            for w, g, (first, second) in zip(self.weights(), gradients, moments, strict=True):
                first += 0.1 * (g - first)
                second += 0.01 * (g * g - second)
                w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
            for reader in self.readers:
                reader.hold()

    def documents(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Mean probability of each language over each text's bytes."""
        lengths = np.diff(offsets)
        count = -(-lengths // WINDOW)
        owner = np.repeat(np.arange(len(lengths)), count)
        starts = offsets[owner] + (np.arange(len(owner)) - (np.cumsum(count) - count)[owner]) * WINDOW
        total = np.zeros((len(lengths), len(self.bias)))
        for first in range(0, len(owner), LANES):
            own = owner[first:first + LANES]
            place = starts[first:first + LANES] + np.arange(WINDOW)[:, None]
            real = place < offsets[own + 1]
            x = np.where(real, data[np.minimum(place, len(data) - 1)].astype(np.int64), PADDING)
            p = self.probabilities(x)
            if not real.all():
                p *= real[:, :, None]
            np.add.at(total, own, p.sum(axis=0))
        return total / np.maximum(lengths, 1)[:, None]


def _training_texts(labelled: DataFrame) -> list[tuple[str, str]]:
    """(lang, excerpt) of up to TRAINING_DOCUMENTS documents per language."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(TRAINING_DOCUMENTS))
    usable = labelled.where("lang is not null and doc_id is not null")
    chosen = usable.groupBy("lang", slot.alias("slot")).agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()
    start = F.pmod(F.xxhash64("doc_id", F.lit("excerpt")), F.greatest(F.lit(1), F.length("text") - EXCERPT + 1)) + 1
    excerpt = F.substring(F.lower("text"), start.cast("int"), F.lit(EXCERPT))
    # At most TRAINING_DOCUMENTS ids for each language.
    rows = usable.join(F.broadcast(chosen), "doc_id").select("doc_id", "lang", excerpt.alias("text"))
    return sorted((r["lang"], r["text"]) for r in rows.where("length(text) > 0").collect())


def train_languages(labelled: DataFrame) -> tuple[list[str], LanguageNetwork | None]:
    """Languages in order and the trained network; none without labelled texts."""
    texts = _training_texts(labelled)
    names = sorted({lang for lang, _ in texts})
    if not names:
        return names, None
    network = LanguageNetwork(len(names))
    network.train([text.encode() for _, text in texts], np.array([names.index(lang) for lang, _ in texts]))
    return names, network


def language_predictions(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """(doc_id, lang_pred, score) per row of docs (doc_id, text).

    labelled: (doc_id, text, lang); rows without a lang are left out. score is
    the mean probability of lang_pred over all bytes of the whole text. Texts
    that are null or have no letter, and all texts if nothing is labelled, get
    "und" with score 0. Other columns are ignored.
    """
    names, network = train_languages(labelled)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                pooled = network.documents(*text_bytes(part.column("text")))
                letters = part.column("has_letter").to_numpy(zero_copy_only=False)
                best = pooled.argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([names[k] if known else UNKNOWN for k, known in
                                                      zip(best, letters, strict=True)]),
                     pa.array(np.where(letters, np.clip(pooled.max(axis=1), 0, 1), 0.0))],
                    ["doc_id", "lang_pred", "score"])

    if network is None:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit(UNKNOWN).alias("lang_pred"),
                           F.lit(0.0).alias("score"))
    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"),
                       letter.alias("has_letter")).mapInArrow(predict, "doc_id long, lang_pred string, score double")
