"""Toxicity scores from a small bidirectional recurrent network, trained and run in numpy.

A word enters as its own vector and as the mean vector of its character
trigrams, so unknown spellings are read by their letters. Two gated recurrent
units read a window of words from either end, and attention decides which words
of the window count. Every text is covered by overlapping windows; its score
comes from the most toxic one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read_documents, training_sample, whole_text
from tillroll.llm.quality_classifier import fit_logistic
from tillroll.sources.tables import read_table

WINDOW_WORDS = 32
STRIDE_WORDS = 24
THRESHOLD = 0.3
TRAINING_DOCUMENTS = 6000
TRAINING_CHARS = 20_000

_UNITS = 8
_WIDTH = 8
_VOCABULARY = 4000
_TRIGRAMS = 2048
_LETTERS = 16
_STEP_LETTERS = 8
_BLOCK_WINDOWS = 4096
_BLOCK_CHARS = 2_000_000
_WORDS = re.compile(r"[^\W\d_]+")
_LONG_WORD = re.compile(r"[^\W\d_]{%d}" % (_LETTERS + 1))
_SCORES_SCHEMA = "doc_id long, score double, predicted int"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _windows(n_words: int) -> np.ndarray:
    """First words of the overlapping windows over a text; a text without words has one, empty."""
    return np.arange(0, max(n_words - WINDOW_WORDS + STRIDE_WORDS, 1), STRIDE_WORDS)


def split_words(text: str) -> list[str]:
    """The words of a whole text in lower case.

    Longer runs of letters, such as clauses in scripts without blanks, come as
    overlapping parts, so that a short word inside one is not drowned by the rest.
    """
    text = text.lower()
    words = _WORDS.findall(text)
    if _LONG_WORD.search(text):
        words = [word[at:at + _LETTERS] for word in words
                 for at in range(0, max(len(word) - _LETTERS + _STEP_LETTERS, 1), _STEP_LETTERS)]
    return words


def trigrams(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all trigrams of all words, one word after the other (with marks for its ends), and how many each has."""
    marked = [f"<{word or ' '}>".encode() for word in words]
    sizes = np.array(list(map(len, marked)))
    codes = np.frombuffer(b"".join(marked), np.uint8).astype(np.int64)
    numbers = (codes[:-2] * 7919 + codes[1:-1] * 104_729 + codes[2:] * 1_299_709) % _TRIGRAMS
    # The last two places before a word's end begin no trigram of its own.
    inside = np.ones(len(codes), bool)
    inside[np.cumsum(sizes) - 1] = inside[np.cumsum(sizes) - 2] = False
    return numbers[inside[:-2]], sizes - 2


class ToxicityNet:
    """The network's weights and what can be done with them."""

    def __init__(self, vocabulary: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.number_of = {word: i + 1 for i, word in enumerate(vocabulary)}  # 0: unknown

        def start(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3, shape).astype(np.float32)

        self.weights = {
            "word": start(len(vocabulary) + 1, _WIDTH), "trigram": start(_TRIGRAMS, _WIDTH),
            "input": start(2, 3, 2 * _WIDTH, _UNITS), "bias": np.zeros((2, 3, 1, _UNITS), np.float32),
            "state": start(2, 3, _UNITS, _UNITS), "attention": start(2 * _UNITS),
            "output": start(2 * _UNITS), "offset": np.full(1, -1, np.float32),
        }
        self.calibration = np.array([1.0, 0.0])

    def _inputs(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Vectors of distinct words, with the numbers that they were looked up by."""
        numbers = np.array([self.number_of.get(word, 0) for word in words], np.int64)
        grams, sizes = trigrams(words)
        mean = np.add.reduceat(self.weights["trigram"][grams], np.cumsum(sizes) - sizes) / sizes[:, None]
        return np.concatenate([self.weights["word"][numbers], mean.astype(self.weights["word"].dtype)], 1), numbers, (grams, sizes)

    def _read(self, gates: np.ndarray, words: np.ndarray, side: int, trace: list | None = None) -> np.ndarray:
        """States (word, window, unit) of one side's unit; ``gates`` holds what each distinct word adds to its gates."""
        hidden, states = np.zeros((words.shape[1], _UNITS), np.float32), np.empty((*words.shape, _UNITS), np.float32)
        for t in range(len(words))[::-1 if side else 1]:
            back, given = hidden @ self.weights["state"][side], gates[:, words[t]]
            keep, reset = _sigmoid(given[:2] + back[:2])
            new = np.tanh(given[2] + reset * back[2])
            if trace is not None:
                trace.append((t, hidden, keep, reset, new, back[2]))
            hidden = states[t] = new + keep * (hidden - new)
        return states

    def _forward(self, vectors: np.ndarray, windows: np.ndarray, traces: tuple | None = None) -> tuple:
        """Logits of ``windows`` (place, window), which hold rows of ``vectors`` or -1 for padding."""
        w, sides = self.weights, []
        # Padding stands in a last row that leaves the state as it is.
        padding = np.array([[[30.0]], [[0.0]], [[0.0]]], np.float32).repeat(_UNITS, 2)
        for side in (0, 1):
            gates = np.concatenate([vectors @ w["input"][side] + w["bias"][side], padding], 1)
            sides.append(self._read(gates, windows, side, traces and traces[side]))
        halves = w["attention"].reshape(2, _UNITS)
        weight = np.where(windows >= 0, sides[0] @ halves[0] + sides[1] @ halves[1], -30)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.concatenate([np.einsum("tnh,tn->nh", states, weight) for states in sides], 1)
        return pooled @ w["output"] + w["offset"][0], sides, weight, pooled

    def slopes(self, words: np.ndarray, windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss over ``windows`` of ``words``, by back-propagation through time."""
        w, traces = self.weights, ([], [])
        vectors, numbers, (grams, sizes) = self._inputs(words)
        logit, sides, weight, pooled = self._forward(vectors, windows, traces)
        slope = {name: np.zeros_like(value) for name, value in w.items()}
        error = ((_sigmoid(logit) - labels) / len(labels)).astype(vectors.dtype)
        slope["output"], slope["offset"][0] = pooled.T @ error, error.sum()
        to_pooled = (error[:, None] * w["output"]).reshape(-1, 2, _UNITS)
        to_weight = sum(np.einsum("tnh,nh->tn", states, to_pooled[:, side]) for side, states in enumerate(sides))
        to_weight = weight * (to_weight - (weight * to_weight).sum(0))
        halves = w["attention"].reshape(2, _UNITS)
        slope["attention"] = np.concatenate([np.einsum("tnh,tn->h", states, to_weight) for states in sides])
        # Words of a batch repeat: sum up what each of them gets in one sorted pass.
        order = np.argsort(windows, axis=None, kind="stable")
        order = order[np.searchsorted(windows.ravel()[order], 0):]
        present, first = np.unique(windows.ravel()[order], return_index=True)
        to_vectors = np.zeros_like(vectors)
        for side in (0, 1):
            arriving = weight[:, :, None] * to_pooled[:, side] + to_weight[:, :, None] * halves[side]
            carried, to_words = 0, np.empty((3, *windows.shape, _UNITS), vectors.dtype)
            for t, hidden, keep, reset, new, inner in reversed(traces[side]):
                carried = carried + arriving[t]
                to_new = carried * (1 - keep) * (1 - new ** 2)
                to_reset = to_new * inner * reset * (1 - reset)
                to_words[:, t] = carried * (hidden - new) * keep * (1 - keep), to_reset, to_new
                back = np.stack([to_words[0, t], to_reset, to_new * reset])
                slope["state"][side] += hidden.T @ back
                carried = carried * keep + (back @ w["state"][side].transpose(0, 2, 1)).sum(0)
            to_gates = np.zeros((3, len(vectors), _UNITS), vectors.dtype)
            to_gates[:, present] = np.add.reduceat(to_words.reshape(3, -1, _UNITS)[:, order], first, axis=1)
            slope["input"][side], slope["bias"][side] = vectors.T @ to_gates, to_gates.sum(1, keepdims=True)
            to_vectors += (to_gates @ w["input"][side].transpose(0, 2, 1)).sum(0)
        np.add.at(slope["word"], numbers, to_vectors[:, :_WIDTH])
        np.add.at(slope["trigram"], grams, np.repeat(to_vectors[:, _WIDTH:] / sizes[:, None], sizes, 0))
        return slope

    def worst_windows(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """For each whole text, the logit of its most toxic window and that window's first word."""
        words = [split_words(text) for text in texts]
        codes, distinct = pd.factorize(np.array([word for own in words for word in own] or [""], object))
        vectors = self._inputs(distinct)[0]
        codes = np.concatenate([codes, np.full(WINDOW_WORDS, -1)])
        starts = [_windows(len(own)) for own in words]
        first = np.cumsum([0, *map(len, words)])
        begin = np.concatenate([start + at for start, at in zip(starts, first)])
        stop = np.repeat(first[1:], list(map(len, starts)))
        logits = np.empty(len(begin), np.float32)
        for at in range(0, len(begin), _BLOCK_WINDOWS):
            place = begin[at:at + _BLOCK_WINDOWS] + np.arange(WINDOW_WORDS)[:, None]
            windows = np.where(place < stop[at:at + _BLOCK_WINDOWS], codes[place], -1)
            logits[at:at + _BLOCK_WINDOWS] = self._forward(vectors, windows)[0]
        cuts = np.cumsum([0, *map(len, starts)])
        worst = [lo + int(logits[lo:hi].argmax()) for lo, hi in zip(cuts, cuts[1:])]
        return logits[worst], begin[worst] - first[:-1]

    def score(self, texts: list[str]) -> np.ndarray:
        """Chance from 0 to 1 that each whole text is toxic."""
        scores, at = [], 0
        while at < len(texts):
            size, end = 0, at
            while end < len(texts) and (end == at or size + len(texts[end]) <= _BLOCK_CHARS):
                size, end = size + len(texts[end]), end + 1
            logits = self.worst_windows(texts[at:end])[0].astype(float)
            scores.append(_sigmoid(self.calibration[0] * logits + self.calibration[1]))
            at = end
        return np.concatenate(scores) if scores else np.zeros(0)


def train_network(texts: list[str], toxic: np.ndarray, rounds: tuple[int, ...] = (150, 150, 150), size: int = 128,
                  rate: float = 0.01) -> ToxicityNet:
    """Train on whole texts marked toxic (1) or not (0).

    The marks say nothing about where in a text the toxic words are. The first
    round takes every window of a toxic text for toxic; later rounds take only
    the one that the network then finds worst. A quarter of the texts of either
    kind only calibrates the scores; with fewer than four of a kind all do.
    """
    place = np.where(toxic == 1, np.cumsum(toxic == 1), np.cumsum(toxic == 0))
    held = place % 4 == 0
    words = [split_words(text) for text in texts]
    spread = Counter(word for own in words for word in set(own))
    net = ToxicityNet([word for word, n in spread.most_common(_VOCABULARY) if n > 2])
    rng, moments = np.random.default_rng(11), {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in net.weights.items()}
    everywhere = [[(i, start) for i in np.flatnonzero(~held & (toxic == label)) for start in _windows(len(words[i]))]
                  for label in (0, 1)]
    step = 0
    for number, steps in enumerate(rounds):
        positive = everywhere[1]
        if number:
            learnt = np.flatnonzero(~held & (toxic == 1))
            positive = list(zip(learnt, net.worst_windows([texts[i] for i in learnt])[1]))
        pools = [everywhere[0], positive]
        for _ in range(steps):
            chosen = [(pools[label][i], label) for label in (0, 1) for i in rng.integers(len(pools[label]), size=size // 2)]
            batch = [words[i][start:start + WINDOW_WORDS] for (i, start), _ in chosen]
            codes, distinct = pd.factorize(np.array([word for own in batch for word in own] or [""], object))
            windows = np.full((len(batch), WINDOW_WORDS), -1)
            windows[np.arange(WINDOW_WORDS) < np.array(list(map(len, batch)))[:, None]] = codes[:sum(map(len, batch))]
            slope, step = net.slopes(distinct, windows.T, np.array([label for _, label in chosen])), step + 1
            for name, value in net.weights.items():  # Adam
                mean, square = moments[name]
                mean += 0.1 * (slope[name] - mean)
                square += 0.001 * (slope[name] ** 2 - square)
                value -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    if len(set(toxic[held])) < 2:
        held[:] = True
    logits = net.worst_windows([texts[i] for i in np.flatnonzero(held)])[0].astype(float)
    net.calibration = fit_logistic(np.stack([logits, np.ones(len(logits))], 1), toxic[held], ridge=0.01)
    return net


def fit_toxicity(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS,
                 max_chars: int = TRAINING_CHARS) -> ToxicityNet | None:
    """Train on at most ``max_documents`` rows with ``text`` and ``toxic``, chosen by a hash of ``doc_id``.

    Longer texts than ``max_chars`` are not learnt from. None if either kind is
    missing.
    """
    usable = labelled.filter(F.col("toxic").isNotNull() & (F.length("text") <= max_chars))
    rows = training_sample(usable, max_documents).select("text", "toxic").collect()
    toxic = np.array([row["toxic"] for row in rows], int)
    if len(set(toxic)) < 2:
        return None
    return train_network([row["text"] for row in rows], toxic)


def score_toxicity(docs: DataFrame, net: ToxicityNet | None, threshold: float = THRESHOLD) -> DataFrame:
    """``score`` and ``predicted`` for the whole text of every row.

    Null text counts as empty, and an empty text is scored like any other.
    Without a network (nothing to learn from) every score is 0.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            scores = net.score(list(batch.pop("text"))) if net else np.zeros(len(batch))
            yield batch.assign(score=scores, predicted=(scores >= threshold).astype("int32"))

    return docs.select("doc_id", whole_text().alias("text")).mapInPandas(score, _SCORES_SCHEMA)


def drop_toxic(docs: DataFrame, net: ToxicityNet | None, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose whole text scores ``threshold`` or more, all columns as they were.

    Raises if there is no network, unless there are no documents either.
    """
    if net is None and not docs.isEmpty():
        raise ValueError("No toxic or no other documents are labelled, so nothing can be told apart.")

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(net.score([text or "" for text in texts]))

    return docs.filter(score("text") < threshold) if net else docs


def held_out() -> Column:
    """A fixed quarter of all documents that is never learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit_on_labels(spark: SparkSession, tables_dir: str) -> ToxicityNet | None:
    """Train on the labelled documents of ``tables_dir`` that are not held out."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").filter(~held_out())
    return fit_toxicity(read_documents(spark, tables_dir).select("doc_id", "text").join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from labels outside the held-out quarter."""
    scored = score_toxicity(read_documents(spark, tables_dir), fit_on_labels(spark, tables_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
