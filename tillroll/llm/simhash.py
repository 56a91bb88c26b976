"""Near-duplicate detection on SimHash fingerprints with an index of byte positions.

Two 64-bit fingerprints that differ in at most four bits differ in at most four
of their eight bytes, so they share at least four bytes at the same positions.
The inverted index lists fingerprints under every choice of four positions and
the bytes found there; a single byte would put 1/256 of the whole corpus into
one list. So every pair that meets shares enough bytes, and only its differing
bits are left to count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import located, read_documents, stored, whole_text
from tillroll.llm.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

_BYTES = 8
_BLOCK = 1 << 16


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text: bit by bit, the majority among the hashes of its word shingles.

    Words are runs of anything but ASCII white space, with A to Z lower-cased.
    A text with fewer words than a shingle is one shingle; one without words has
    fingerprint 0.
    """
    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(token) + 1 for token in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(tokens))
    spans = list(zip(starts[:len(tokens) - width + 1].tolist(), ends[width - 1:].tolist()))
    hash_of, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(spans), _BLOCK):
        hashes = np.array([hash_of(joined[start:end], HASH_SEED) for start, end in spans[at:at + _BLOCK]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def with_fingerprints(placed: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, place and ``fingerprint`` (as a signed long) of every row from :func:`~tillroll.llm.common.located`."""

    def fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([fingerprint(text, words) for text in batch.pop("text")], np.uint64)
            yield batch.assign(fingerprint=values.view(np.int64))

    rows = placed.select(F.col("row.doc_id").cast("long").alias("doc_id"), "_file", "_row",
                         F.col("row.text").alias("text")).withColumn("text", whole_text())
    return rows.mapInPandas(fingerprints, "doc_id long, _file string, _row long, fingerprint long")


def index_postings(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``posting`` and ``fingerprint``: one row for each choice of positions that linked fingerprints must share."""
    shared = _BYTES - max_bits

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(np.int64)
            at = np.ascontiguousarray(values).view(np.uint8).reshape(-1, _BYTES)
            for number, positions in enumerate(combinations(range(_BYTES), shared)):
                posting = np.full(len(values), number, np.int64)
                for position in positions:
                    posting = posting << 8 | at[:, position]
                yield pd.DataFrame({"posting": posting, "fingerprint": values})

    return fingerprints.mapInPandas(post, "posting long, fingerprint long")


def spanning_links(values: np.ndarray, max_bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that connect the fingerprints of one posting as all their links would, at most one for each."""
    heads, tails = [], []
    left = values
    while len(left):
        reached, left = [left[:1]], left[1:]
        while reached and len(left):
            for head in reached.pop():
                differing = left ^ head
                close = np.bitwise_count(differing.view(np.uint64)) <= max_bits
                if close.any():
                    reached.append(left[close])
                    heads.append(np.full(len(reached[-1]), head))
                    tails.append(reached[-1])
                    left = left[~close]
                if not len(left):
                    break
    return heads, tails


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints exactly as all pairs within ``max_bits`` would.

    Postings arrive sorted, so a task holds one posting and one batch at a time.
    """

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        open_rows = np.empty((2, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([open_rows, batch[["posting", "fingerprint"]].to_numpy(np.int64).T], axis=1)
            last = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0
            open_rows = rows[:, last:]
            yield _posting_links(rows[:, :last], max_bits)
        yield _posting_links(open_rows, max_bits)

    postings = index_postings(fingerprints, max_bits)
    return (postings.repartition("posting").sortWithinPartitions("posting")
            .mapInPandas(link, "a long, b long").distinct())


def _posting_links(rows: np.ndarray, max_bits: int) -> pd.DataFrame:
    bounds = np.flatnonzero(np.diff(rows[0], prepend=-1, append=-1))
    heads, tails = [], []
    for at in np.flatnonzero(np.diff(bounds) > 1):
        more = spanning_links(np.ascontiguousarray(rows[1, bounds[at]:bounds[at + 1]]), max_bits)
        heads += more[0]
        tails += more[1]
    if not heads:
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    return pd.DataFrame({"a": np.concatenate(heads), "b": np.concatenate(tails)}).drop_duplicates()


def find_near_copies(placed: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every row from :func:`~tillroll.llm.common.located`.

    Returns ``doc_id``, ``_file``, ``_row``, ``fingerprint``, ``component_id``
    and ``kept``. Groups are the connected components of fingerprints that
    differ in at most ``max_bits`` bits; ``component_id`` is the smallest
    ``doc_id`` of the group, null only if all are, and exactly one row that
    has it is kept. Null text counts as empty and has fingerprint 0, which
    links like any other.
    """
    rows = stored(with_fingerprints(placed, words), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "_file", "_row")).alias("first")
    distinct = stored(rows.groupBy("fingerprint").agg(first), "distinct-fingerprints")
    links = link_fingerprints(distinct.select("fingerprint"), max_bits)
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    groups = rooted.groupBy("root").agg(F.min("first").alias("keep"))
    component_of = rooted.select("fingerprint", "root").join(groups, "root").select("fingerprint", "keep")
    kept = (F.col("keep._file") == F.col("_file")) & (F.col("keep._row") == F.col("_row"))
    return rows.join(component_of, "fingerprint").select(
        "doc_id", "_file", "_row", "fingerprint", F.col("keep.doc_id").alias("component_id"), kept.alias("kept"))


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each group of near copies, all columns as they were."""
    placed = located(docs)
    kept = find_near_copies(placed, words, max_bits).filter("kept").select("_file", "_row")
    return placed.join(kept, ["_file", "_row"], "left_semi").select("row.*")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    found = find_near_copies(located(read_documents(spark, tables_dir)))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
