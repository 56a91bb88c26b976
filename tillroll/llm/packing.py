"""Packing tokenised documents into training sequences by best-fit decreasing.

Only lengths matter to best-fit decreasing, and there are at most
``capacity`` of them. So Spark counts the pieces of each length, the plan is
made once for these counts (:func:`plan_bins`), and every piece then looks up
its own place from its rank among the pieces of its length. The packing is the
one that a single pass over all documents, longest first, would give, and
neither the plan nor any task grows with the corpus.
"""

from __future__ import annotations

import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.common import Memo, read_documents, stored, tokenizer_file, whole_text

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

_CLOSING_MARKS = ".,|!*#$%&;:?"
_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PLACED_SCHEMA = _PIECE_SCHEMA + ", sequence_id long, offset long"


class WordBpe:
    """Ids of whole texts, with each distinct word tokenised once.

    The vocabulary drops white space and no token reaches across it, so the
    ids of a text are those of its words in turn. A word made of letters and
    closing marks is two tokenizer inputs, since letters and marks never merge.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._letters = Memo(lambda word: self._pack(token.id for token in self._model.tokenize(word)), 500_000)
        self._words = Memo(self._encode_word, 500_000)

    @staticmethod
    def _pack(ids) -> bytes:
        return array("I", ids).tobytes()

    def _encode_word(self, word: str) -> bytes:
        letters = word.rstrip(_CLOSING_MARKS)
        if letters.isascii() and letters.isalpha():
            marks = word[len(letters):]
            return self._letters[letters.lower()] + (self._words[marks] if marks else b"")
        return self._pack(self._tokenizer.encode(word, add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._words.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def load_word_bpe(path: str) -> WordBpe:
    """The vocabulary of a ``tokenizers`` file, loaded once per Python process."""
    return WordBpe(path)


class OpenBins:
    """A segment tree over remaining capacities: which of them some open bin has."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._any = bytearray(2 * self._leaves)

    def mark(self, remaining: int, is_open: bool) -> None:
        node = self._leaves + remaining
        self._any[node] = is_open
        while node > 1:
            node //= 2
            self._any[node] = self._any[2 * node] | self._any[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The least remaining capacity of at least ``length`` that an open bin has."""
        node = self._leaves + length
        if self._any[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self._any[node + 1]:
                node += 1
                while node < self._leaves:
                    node = 2 * node + (not self._any[2 * node])
                return node - self._leaves
            node //= 2
        return None


def plan_bins(counts: dict[int, int], capacity: int) -> dict[int, list[tuple[int, int, int, int]]]:
    """Best-fit decreasing for ``counts[length]`` pieces of each length.

    Returns runs ``(first rank, first bin, offset, each)`` for each length. The
    pieces of a run fill one bin after the other with ``each`` pieces, the
    first of them at ``offset``. The tightest bin for a piece stays the
    tightest for the next of its length until it is full, so bins that are
    equally full are filled as one run, and the work depends on the number of
    lengths, not of pieces.
    """
    tree, bins, opened, plan = OpenBins(capacity), {}, 0, {}

    def leave(remaining: int, first: int, size: int) -> None:
        if remaining and size:
            bins.setdefault(remaining, []).append((first, size))
            tree.mark(remaining, True)

    for length in sorted(counts, reverse=True):
        rank, runs = 0, []
        while rank < counts[length]:
            left = counts[length] - rank
            remaining = tree.tightest(length)
            if remaining is None:
                remaining, first = capacity, opened
                size = -(-left // (capacity // length))
                opened += size
            else:
                first, size = bins[remaining].pop()
                tree.mark(remaining, bool(bins[remaining]))
            each = remaining // length
            placed = min(left, size * each)
            full, over = divmod(placed, each)
            runs.append((rank, first, capacity - remaining, each))
            rank += placed
            leave(remaining - each * length, first, full)
            leave(remaining - over * length, first + full, size - full if not over else 1)
            if over:
                leave(remaining, first + full + 1, size - full - 1)
        plan[length] = runs
    return plan


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS,
                  end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Tokenise whole texts, end each with ``end_id`` and cut those longer than ``capacity``.

    One row per piece: its number, its first token's place in the document,
    its length and the CRC-32 of its ids. Null text counts as empty and gives
    one piece that holds only ``end_id``.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, end = load_word_bpe(vocabulary), array("I", [end_id]).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = bpe.encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            pieces = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield pieces.astype({"doc_id": batch["doc_id"].dtype})

    return docs.select("doc_id", whole_text().alias("text")).mapInPandas(cut, _PIECE_SCHEMA)


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give every piece (columns of :func:`cut_documents`) its ``sequence_id`` and ``offset``.

    Pieces of one length are ranked in slices, so that a length which most
    pieces share is spread over many tasks. ``pieces`` is read twice and must
    give the same rows both times, as a stored table does.
    """
    slices = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = pieces.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)).cast("int"))
    sizes = sliced.groupBy("length", "_slice").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.partitionBy("length").orderBy("_slice")) - F.col("_size")
    starts = sizes.select("length", "_slice", before.alias("_before"))
    rank = F.row_number().over(Window.partitionBy("length", "_slice").orderBy("doc_id", "piece", "start")) - 1
    ranked = sliced.withColumn("_rank", rank).join(starts, ["length", "_slice"])

    # One count per length: at most `capacity` rows, whatever the number of pieces.
    counts = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("_size").alias("n")).collect()}
    plan = pieces.sparkSession.sparkContext.broadcast(plan_bins(counts, capacity))

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            places = []
            for length, rank in zip(batch["length"], batch["_rank"] + batch["_before"]):
                runs = plan.value[length]
                first_rank, first_bin, offset, each = runs[bisect_right(runs, (rank, float("inf"))) - 1]
                ahead, within = divmod(rank - first_rank, each)
                places.append((first_bin + ahead, offset + within * length))
            batch[["sequence_id", "offset"]] = pd.DataFrame(places, index=batch.index, columns=["s", "o"], dtype="int64")
            yield batch.drop(columns=["_rank", "_before"])

    return ranked.select(*pieces.columns, "_rank", "_before").mapInPandas(place, _PLACED_SCHEMA)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as best-fit decreasing finds.

    One row per piece, in no order: sequences have no gaps and every token of
    every document is in exactly one. Rows that repeat are packed as often as
    they occur; an empty table gives no rows; other columns are not read.
    """
    return place_pieces(stored(cut_documents(docs, vocabulary, capacity), "pieces"), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 4096 tokens."""
    return pack_documents(read_documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))
