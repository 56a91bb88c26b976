"""Quality scores from two views of a page that teach each other (co-training).

One classifier sees only the text, the other only the metadata. In every round
both score all unlabelled documents, each labels those it is surest of, and the
other learns from these labels. Both are then calibrated on documents held back
for it, and their log-odds are added.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read_documents, stored, training_sample, whole_text
from tillroll.sources.tables import read_table

TRAINING_DOCUMENTS = 6000
ROUNDS = 5
HANDED_OVER = 400

_SUFFIXES = 256
_BUCKETS = 128
_MARKS = "#*$%&|<>!?.,;:\n\""
_TEXT_VIEW = len(_MARKS) + 6 + _SUFFIXES
_SCORES_SCHEMA = "doc_id long, text_score double, metadata_score double, score double, predicted int"


def text_view(text: str) -> np.ndarray:
    """What the text classifier sees: rates of marks, capitals and repeats, and which word endings are frequent."""
    words, size = text.split(), max(len(text), 1)
    count = max(len(words), 1)
    rates = [text.count(mark) / size for mark in _MARKS]
    shape = [sum(map(str.isupper, words)) / count, sum(map(str.istitle, words)) / count, len(set(words)) / count,
             np.log1p(len(words)) / 10, sum(map(text.count, "0123456789")) / size, 1.0]
    endings = np.bincount([zlib.crc32(word[-2:].encode("utf-8", "surrogatepass")) % _SUFFIXES for word in set(words)],
                          minlength=_SUFFIXES) / count
    return np.concatenate([np.sqrt(rates), shape, np.sqrt(endings)])


def metadata_view(lang: str | None, source: str | None, n_chars: float | None) -> np.ndarray:
    """What the metadata classifier sees: hashed language, source and magnitude of length; nulls are values too."""
    row = np.zeros(_BUCKETS + 1)
    size = -1 if n_chars is None or n_chars != n_chars else int(np.log2(max(n_chars, 0) + 1))
    for name, value in (("lang", lang), ("source", source), ("size", size)):
        row[zlib.crc32(f"{name}={value}".encode("utf-8", "surrogatepass")) % _BUCKETS] += 1
    row[-1] = 1
    return row


def fit_logistic(rows: np.ndarray, labels: np.ndarray, steps: int = 25, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression by Newton's method."""
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        chance = _chance(rows @ weights)
        slope = rows.T @ (labels - chance) - ridge * weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + ridge * np.eye(len(weights))
        change = np.linalg.solve(curve, slope)
        weights += change
        if np.abs(change).max() < 1e-6:
            break
    return weights


def _chance(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def co_train(views: list[np.ndarray], labels: np.ndarray, surest: Callable, share: float,
             rounds: int = ROUNDS) -> list[np.ndarray]:
    """Weights for both views of the labelled documents, calibration included.

    In every round ``surest(weights, share)`` gives for each view the rows and
    labels that the other view hands to it. ``share`` is that of label 1 among
    all labelled documents, which ``labels`` need not keep to.
    """
    held = np.arange(len(labels)) % 4 == 0
    taught = [(view[~held], labels[~held]) for view in views]
    for _ in range(rounds):
        handed = surest([fit_logistic(*own) for own in taught], share)
        taught = [tuple(map(np.concatenate, zip(own, new))) for own, new in zip(taught, handed)]
    drawn, calibrated = labels.mean(), []
    for view, own in zip(views, taught):
        weights = fit_logistic(*own)
        slope, shift = fit_logistic(np.stack([view[held] @ weights, np.ones(held.sum())], 1), labels[held], ridge=1e-3)
        weights = weights * max(slope, 0.0)
        shift += np.log(share / (1 - share)) - np.log(drawn / (1 - drawn))
        weights[view.shape[1] - 1 if view.shape[1] == _BUCKETS + 1 else len(_MARKS) + 5] += shift
        calibrated.append(weights)
    return calibrated


def _with_views(docs: DataFrame) -> DataFrame:
    """``doc_id``, both views of each whole document in one binary column, and a ``key`` that only equal rows share."""

    def view(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [np.concatenate([text_view(text), own]).astype(np.float32).tobytes()
                    for text, own in zip(batch["text"], _metadata_rows(batch))]
            yield batch[["doc_id", "key"]].assign(views=rows)

    columns = ["lang", "source", "n_chars"]
    key = F.xxhash64("doc_id", "text", *columns).alias("key")
    return docs.select("doc_id", key, whole_text().alias("text"), *columns).mapInPandas(
        view, "doc_id long, key long, views binary")


def _split_views(views: pd.Series) -> list[np.ndarray]:
    rows = np.frombuffer(b"".join(views), np.float32).reshape(len(views), _TEXT_VIEW + _BUCKETS + 1)
    return [rows[:, :-_BUCKETS - 1].astype(float), rows[:, -_BUCKETS - 1:].astype(float)]


def surest_of(unlabelled: DataFrame, size: int = HANDED_OVER) -> Callable:
    """What :func:`co_train` asks for in each round, found among all rows of ``unlabelled``.

    Each view hands over the ``size`` documents (at most a tenth of all) that it
    is surest of and has not handed over before, in the proportion of the
    labels. Each task sends only the scores of its own surest documents to
    Spark's driver, which then fetches the views of those chosen.
    """
    size = min(size, unlabelled.count() // 10)
    before = [np.zeros(0, np.int64), np.zeros(0, np.int64)]

    def surest(weights: list[np.ndarray], share: float) -> list[tuple[np.ndarray, np.ndarray]]:
        high = round(size * share)

        def ends(scores: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
            # Equal scores, frequent with metadata, are put in order by the key, which is a hash.
            scores = scores.drop_duplicates("key").sort_values(["logit", "key"])
            return scores[:size - high], scores[max(len(scores) - high, 0):]

        def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            best = [pd.DataFrame({"key": np.zeros(0, np.int64), "logit": np.zeros(0)})] * 2
            for batch in batches:
                for teacher, view in enumerate(_split_views(batch["views"])):
                    scores = pd.DataFrame({"key": batch["key"], "logit": view @ weights[teacher]})
                    free = scores[~scores["key"].isin(before[teacher])]
                    best[teacher] = pd.concat(ends(pd.concat([best[teacher], free])))
            yield from (own.assign(teacher=teacher)[["teacher", "key", "logit"]] for teacher, own in enumerate(best))

        scores = unlabelled.mapInPandas(score, "teacher int, key long, logit double").toPandas()
        chosen = [ends(scores[scores["teacher"] == teacher]) for teacher in (0, 1)]
        keys = [np.concatenate([low["key"], top["key"]]) for low, top in chosen]
        wanted = np.unique(np.concatenate(keys)).tolist()
        rows = unlabelled.filter(F.col("key").isin(wanted)).toPandas().drop_duplicates("key").set_index("key")["views"]
        handed = []
        for pupil, teacher in ((0, 1), (1, 0)):
            before[teacher] = np.concatenate([before[teacher], keys[teacher]])
            labels = np.repeat([0, 1], list(map(len, chosen[teacher])))
            handed.append((_split_views(rows.loc[keys[teacher]])[pupil], labels))
        return handed

    return surest


def fit_views(docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS) -> list[np.ndarray] | None:
    """Co-train on at most ``max_documents`` labelled documents, chosen by a hash of ``doc_id``, and all unlabelled ones.

    Up to half of the sample has either label, so a rare one is learnt too.
    Returns None if no document has one of the two labels.
    """
    known = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    # Views are much smaller than texts, so only they are moved to meet the labels.
    viewed = stored(_with_views(docs).join(known, "doc_id", "left"), "views")
    counts = {row["quality"]: row["count"] for row in viewed.groupBy("quality").count().collect()}
    if not {0, 1} <= set(counts):
        return None
    halves = [training_sample(viewed.filter(F.col("quality") == label), max_documents // 2) for label in (0, 1)]
    rows = halves[0].union(halves[1]).toPandas().sort_values("key")
    return co_train(_split_views(rows["views"]), rows["quality"].to_numpy(), surest_of(viewed.filter("quality IS NULL")),
                    counts[1] / (counts[0] + counts[1]))


def _metadata_rows(rows: pd.DataFrame) -> np.ndarray:
    return np.array([metadata_view(*row) for row in zip(rows["lang"], rows["source"], rows["n_chars"])]).reshape(
        -1, _BUCKETS + 1)


def score_quality(docs: DataFrame, weights: list[np.ndarray] | None) -> DataFrame:
    """Chance that each row is a good document, from either view and from both.

    Null text counts as empty and null metadata as a value of its own. Without
    weights (nothing to learn from) every score is 0.5.
    """

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if weights is None or batch.empty:
                text = metadata = np.zeros(len(batch))
            else:
                text = np.array([text_view(text) @ weights[0] for text in batch["text"]])
                metadata = _metadata_rows(batch) @ weights[1]
            both = _chance(text + metadata)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_score": _chance(text),
                                "metadata_score": _chance(metadata), "score": both,
                                "predicted": (both >= 0.5).astype("int32")})

    return docs.select("doc_id", whole_text().alias("text"), "lang", "source", "n_chars").mapInPandas(
        score, _SCORES_SCHEMA)


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality scores of all documents, learnt from ``labels`` and from unlabelled documents."""
    docs = read_documents(spark, tables_dir)
    return score_quality(docs, fit_views(docs, read_table(spark, tables_dir, "labels")))
