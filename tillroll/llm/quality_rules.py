"""Quality rules over counts, then a conditional random field that tells content lines from boilerplate.

The lines of a document are a sequence: boilerplate comes in blocks, so a
line's label depends on its own look and on its neighbours' labels. A
linear-chain conditional random field holds both, Viterbi decoding finds the
most likely labelling, and the share of characters in content lines decides whether
a document stays.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read_documents, training_sample, whole_text
from tillroll.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
TRAINING_DOCUMENTS = 3000
TRAINING_CHARS = 20_000

_BLANKS = " \t\n\r\x0b\x0c"
_CONTENT, _BOILERPLATE = 0, 1
# Upper bounds of the classes that each share or count of a line falls into.
_SHARES = (0.0, 0.02, 0.1, 0.3)
_LENGTHS = (2, 8, 20, 60)
_CLASSES = 5
_FEATURES = 7
_COUNTS_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                  "n_repeat_words long, base_failed boolean, kept boolean, content_share double")


def _level(value: float, bounds: tuple) -> int:
    return sum(value > bound for bound in bounds)


def line_features(lines: list[str]) -> np.ndarray:
    """A row of feature numbers for each line that has a word: one class for each trait."""
    seen, rows = set(), []
    for line in lines:
        words, size = line.split(), max(len(line), 1)
        traits = (
            _level(len(words), _LENGTHS),
            _level(sum(map(line.count, SYMBOLS)) / size, _SHARES),
            _level(line.count("!") / size, _SHARES),
            _level(sum(map(str.isupper, words)) / max(len(words), 1), _SHARES),
            _level(1 - len(set(words)) / max(len(words), 1), _SHARES),
            int(line in seen),
            _level(sum(map(line.count, "0123456789")) / size, _SHARES),
        )
        seen.add(line)
        rows.append([_CLASSES * trait + level for trait, level in enumerate(traits)])
    return np.array(rows, np.int64).reshape(-1, _FEATURES)


@dataclass
class LineField:
    """A linear-chain conditional random field with two labels."""

    emission: np.ndarray  # feature x label
    transition: np.ndarray  # label x next label

    def decode(self, features: np.ndarray) -> np.ndarray:
        """The most likely labels of a document's lines (Viterbi)."""
        (stay0, leave0), (leave1, stay1) = self.transition.tolist()
        back, content, boilerplate = [], 0.0, 0.0
        for first, (a, b) in enumerate(self.emission[features].sum(1).tolist()):
            if first:
                from0 = content + stay0 < boilerplate + leave1
                from1 = content + leave0 < boilerplate + stay1
                back.append((from0, from1))
                content, boilerplate = (boilerplate + leave1 if from0 else content + stay0,
                                        boilerplate + stay1 if from1 else content + leave0)
            content, boilerplate = content + a, boilerplate + b
        labels = [int(boilerplate > content)]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return np.array(labels[::-1])


def fit_field(documents: list[np.ndarray], labels: list[np.ndarray], steps: int = 150, rate: float = 0.1,
              decay: float = 1e-3) -> LineField:
    """Maximise the likelihood of ``labels`` by gradient ascent, all documents side by side."""
    order = np.argsort([-len(document) for document in documents])
    documents, labels = [documents[i] for i in order], [labels[i] for i in order]
    longest = len(documents[0])
    # Row t holds the t-th line of every document that has one; these are the first `alive[t]`.
    alive = [sum(len(document) > t for document in documents) for t in range(longest)]
    features = [np.array([document[t] for document in documents[:n]]) for t, n in enumerate(alive)]
    truth = [np.array([label[t] for label in labels[:n]]) for t, n in enumerate(alive)]
    field = LineField(np.zeros((_FEATURES * _CLASSES, 2)), np.zeros((2, 2)))
    total = sum(alive)
    square = [np.zeros_like(field.emission), np.zeros_like(field.transition)]
    for _ in range(steps):
        scores = [field.emission[rows].sum(1) for rows in features]
        forward = [scores[0]]
        for t in range(1, longest):
            before = forward[-1][:alive[t], :, None] + field.transition
            forward.append(np.logaddexp(before[:, 0], before[:, 1]) + scores[t])
        backward = np.zeros((alive[-1], 2))
        slope = [-decay * total * field.emission, -decay * total * field.transition]
        for t in range(longest - 1, -1, -1):
            joint = forward[t] + backward
            share = np.exp(joint - np.logaddexp(joint[:, :1], joint[:, 1:]))
            error = np.eye(2)[truth[t]] - share
            np.add.at(slope[0], features[t], error[:, None, :])
            if t:
                inward = scores[t] + backward
                pair = forward[t - 1][:alive[t], :, None] + field.transition + inward[:, None, :]
                pair = np.exp(pair - np.logaddexp.reduce(pair.reshape(len(pair), 4), axis=1)[:, None, None])
                slope[1] -= pair.sum(0)
                np.add.at(slope[1], (truth[t - 1][:alive[t]], truth[t]), 1)
                onward = field.transition + inward[:, None, :]
                backward = np.zeros((alive[t - 1], 2))
                backward[:alive[t]] = np.logaddexp(onward[:, :, 0], onward[:, :, 1])
        for value, step, seen in zip((field.emission, field.transition), slope, square):
            step /= total
            seen += step ** 2
            value += rate * step / np.sqrt(seen + 1e-12)
    return field


def _lines_with_words(text: str) -> list[str]:
    return [line for line in text.split("\n") if line.strip(_BLANKS)]


def train_line_field(labelled: DataFrame, max_documents: int = TRAINING_DOCUMENTS,
                     max_chars: int = TRAINING_CHARS) -> LineField:
    """Learn from documents marked good (``quality`` 1) or bad (0) how their lines look.

    Lines carry no labels of their own. At first every line of a bad document
    counts as boilerplate; the field fitted to that then relabels the bad
    documents' lines, whose ordinary lines thereby turn into content, and is
    fitted again. At most ``max_documents`` documents of up to ``max_chars``
    characters are used, chosen by a hash of ``doc_id``. Without any, every
    line is content.
    """
    usable = labelled.filter(F.col("quality").isNotNull() & (F.length("text") <= max_chars))
    sample = training_sample(usable, max_documents).select("text", "quality").collect()
    rows = [(line_features(_lines_with_words(row["text"])), row["quality"]) for row in sample]
    rows = [(features, quality) for features, quality in rows if len(features)]
    if not rows:
        return LineField(np.tile([1e-6, 0.0], (_FEATURES * _CLASSES, 1)), np.zeros((2, 2)))
    documents = [features for features, _ in rows]
    labels = [np.full(len(features), _BOILERPLATE if quality == 0 else _CONTENT) for features, quality in rows]
    field = fit_field(documents, labels)
    labels = [field.decode(features) if quality == 0 else label for (features, quality), label in zip(rows, labels)]
    return fit_field(documents, labels)


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in a 3-word window that occurs at least twice in ``words``."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    again = np.array([counts[window] > 1 for window in windows])
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(windows) + shift] |= again
    return int(covered.sum())


def judge_texts(docs: DataFrame, field: LineField, min_content_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """Counts, rules and verdict for the whole text of every row.

    Words are runs of anything but ASCII white space. Null text has none and
    fails the rule on length; so does empty text. Repeated rows are judged
    each for itself.
    """

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = text.encode("utf-8", "surrogatepass").split()
                lines = _lines_with_words(text)
                repeated = repeated_words(words)
                failed = len(words) < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * len(words)
                share = 0.0
                if lines:
                    sizes = np.array([len(line) for line in lines])
                    share = float(sizes[field.decode(line_features(lines)) == _CONTENT].sum() / sizes.sum())
                rows.append((len(words), len(text) - sum(map(text.count, _BLANKS)), sum(map(text.count, SYMBOLS)),
                             len(lines) - len(set(lines)), repeated, failed,
                             not failed and share >= min_content_share, share))
            names = [name.split()[0] for name in _COUNTS_SCHEMA.split(", ")][1:]
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(rows, columns=names, index=batch.index)], axis=1)

    return docs.select("doc_id", whole_text().alias("text")).mapInPandas(judge, _COUNTS_SCHEMA)


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the quality rules and the line labelling to all documents, learning from the labelled ones."""
    docs = read_documents(spark, tables_dir)
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "quality")
    return judge_texts(docs, train_line_field(docs.select("doc_id", "text").join(labels, "doc_id")))
