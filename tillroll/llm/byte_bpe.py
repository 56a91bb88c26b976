"""Byte-level BPE encoding by a finite-state transducer, and streaming decoding.

A byte string has exactly one segmentation into vocabulary tokens in which
every two neighbours would stay apart if merged on their own; that
segmentation is what merging by rank arrives at. Reading bytes from left to
right, a nondeterministic transducer guesses where tokens end and checks each
neighbouring pair. :class:`MergeTransducer` determinises it lazily: a state is
the set of guesses still alive, computed on first use and then remembered, and
a token is emitted as soon as all living guesses agree on it.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.common import Memo, read_documents, tokenizer_file, whole_text

# The published split pattern of the vocabulary: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters with the Unicode property White_Space.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
# No match of the split pattern reaches from a visible character into the white space after it,
# so a text can be cut there and equal pieces need splitting only once.
_PIECES = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")

# Above every rank.
_NEVER = 1 << 40
_DECODED_IDS = 8192
_ENCODED_SCHEMA = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file; a token's rank is its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeTransducer:
    """Encodes byte strings with the merges that ``ranks`` implies."""

    def __init__(self, ranks: dict[bytes, int], max_transitions: int = 1_000_000):
        self._ranks = ranks
        self._bytes_of = {rank: token for token, rank in ranks.items()}
        self._children: list[dict[int, int]] = [{}]
        self._token_at: list[int | None] = [None]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                if byte not in self._children[node]:
                    self._children[node][byte] = len(self._children)
                    self._children.append({})
                    self._token_at.append(None)
                node = self._children[node][byte]
            self._token_at[node] = rank
        self._edges = Memo(self._edge_parts)
        self._stay_apart = Memo(self._compare_edges, max_transitions)
        self._max_transitions = max_transitions
        self._forget()

    def _forget(self) -> None:
        # A guess is (tokens not yet emitted, last token, node of the vocabulary tree).
        self._guesses = [(((), None, 0),)]
        self._state_of = {self._guesses[0]: 0}
        self._transitions: dict[int, tuple[tuple[int, ...], int]] = {}

    def merge(self, piece: bytes, until: int = 1) -> list[bytes]:
        """Merge the lowest-ranked neighbours again and again, down to ``until`` parts: the definition, for short pieces."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > until:
            rank, i = min((self._ranks.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == _NEVER:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edge_parts(self, key: tuple[bytes, int]) -> list[bytes]:
        """What stands at a token's first (0) or last (-1) edge while it is merged, from a byte to the whole token."""
        token, side = key
        if len(token) == 1:
            return [token]
        return [*self._edges[self.merge(token, 2)[side], side], token]

    def _compare_edges(self, pair: tuple[int, int]) -> bool:
        """Whether two neighbouring tokens come out of merging their joined bytes unchanged.

        They do unless, at some point, joining the parts on either side of the
        border ranks before the merge that takes one of them further inwards.
        """
        before = self._edges[self._bytes_of[pair[0]], -1]
        after = self._edges[self._bytes_of[pair[1]], 0]
        i = j = 0
        while True:
            left = self._ranks[before[i + 1]] if i + 1 < len(before) else _NEVER
            right = self._ranks[after[j + 1]] if j + 1 < len(after) else _NEVER
            joined = self._ranks.get(before[i] + after[j], _NEVER)
            if joined < left and joined <= right and joined != _NEVER:
                return False
            if left == right == _NEVER:
                return True
            if left <= right:
                i += 1
            else:
                j += 1

    def _step(self, state: int, byte: int) -> tuple[tuple[int, ...], int]:
        alive = []
        for waiting, last, node in self._guesses[state]:
            child = self._children[node].get(byte)
            if child is None:
                continue
            if self._children[child]:
                alive.append((waiting, last, child))
            token = self._token_at[child]
            if token is not None and (last is None or self._stay_apart[last, token]):
                alive.append(((*waiting, token), token, 0))
        agreed = os.path.commonprefix([waiting for waiting, _, _ in alive])
        guesses = tuple((waiting[len(agreed):], last, node) for waiting, last, node in alive)
        if guesses not in self._state_of:
            self._state_of[guesses] = len(self._guesses)
            self._guesses.append(guesses)
        return tuple(agreed), self._state_of[guesses]

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one piece of text (a match of the split pattern)."""
        if len(self._transitions) > self._max_transitions:
            self._forget()
        transitions, ids, state = self._transitions, [], 0
        for byte in piece:
            key = state << 8 | byte
            step = transitions.get(key)
            if step is None:
                step = transitions[key] = self._step(state, byte)
            emitted, state = step
            if emitted:
                ids += emitted
        for waiting, _, node in self._guesses[state]:
            if node == 0:
                ids += waiting
        return ids


class ByteBpe:
    """A byte-level vocabulary with its split pattern."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._bytes_of = {rank: token for token, rank in ranks.items()}
        self._transducer = MergeTransducer(ranks)
        self._split = regex.compile(pattern).findall
        # Pieces differ in punctuation more than their words do, hence two levels.
        self._packed = Memo(self._encode_piece, 500_000)
        self._packed_match = Memo(lambda match: array("I", self._transducer.encode(match.encode())).tobytes(), 500_000)
        self._whole = {rank: _as_text(token) for rank, token in self._bytes_of.items()}

    def _encode_piece(self, piece: str) -> bytes:
        return b"".join(map(self._packed_match.__getitem__, self._split(piece)))

    def encode(self, text: str) -> array:
        """Ids of a whole text, without special tokens."""
        return array("I", b"".join(map(self._packed.__getitem__, _PIECES.findall(text))))

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self._bytes_of.__getitem__, ids))

    def decode_stream(self, chunks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text of a token stream, chunk by chunk.

        The state between tokens is the start of a character whose last bytes
        are still to come. Bytes that can't continue it become U+FFFD, as they
        do when the joined bytes are decoded at once.
        """
        open_bytes = b""
        for chunk in chunks:
            text = []
            for token in chunk:
                whole = self._whole[token]
                if whole is None or open_bytes:
                    whole, open_bytes = _advance(open_bytes, self._bytes_of[token])
                text.append(whole)
            yield "".join(text)
        if open_bytes:
            yield "�"


def _as_text(token: bytes) -> str | None:
    try:
        return token.decode()
    except UnicodeDecodeError:
        return None


def _follows(start: bytes, byte: int) -> bool:
    """Whether ``byte`` can come next in the UTF-8 character begun by ``start``."""
    if len(start) == 1:
        # No overlong forms, no surrogates, nothing above U+10FFFF.
        low, high = {0xE0: (0xA0, 0xBF), 0xED: (0x80, 0x9F), 0xF0: (0x90, 0xBF),
                     0xF4: (0x80, 0x8F)}.get(start[0], (0x80, 0xBF))
        return low <= byte <= high
    return 0x80 <= byte <= 0xBF


def _advance(start: bytes, more: bytes) -> tuple[str, bytes]:
    """Run the UTF-8 state machine from the open character ``start`` over ``more``: text and new open character."""
    text = []
    for byte in more:
        if start:
            if _follows(start, byte):
                start += bytes([byte])
                if len(start) == 2 + (start[0] >= 0xE0) + (start[0] >= 0xF0):
                    text.append(start.decode())
                    start = b""
                continue
            text.append("�")
            start = b""
        if byte < 0x80:
            text.append(chr(byte))
        elif 0xC2 <= byte <= 0xF4:
            start = bytes([byte])
        else:
            text.append("�")
    return "".join(text), start


@lru_cache(maxsize=2)
def load_byte_bpe(path: str) -> ByteBpe:
    """The vocabulary of a ``.tiktoken`` file, loaded once per Python process."""
    return ByteBpe(read_ranks(path))


def encode_texts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Every row's ``doc_id`` and whole ``text`` with ``ids``, the text's token ids.

    Null text counts as empty and has no ids. Rows that repeat stay repeated;
    columns other than ``doc_id`` and ``text`` are not read.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load_byte_bpe(vocabulary)
        for batch in batches:
            yield batch.assign(ids=[list(bpe.encode(text)) for text in batch["text"]])

    return docs.select("doc_id", whole_text().alias("text")).mapInPandas(
        encode, "doc_id long, text string, ids array<long>")


def encode_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token count and digests of ids and decoded bytes for every row, to verify a tokenised corpus.

    ``ids_sha256`` is over the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` over the bytes that decoding the ids gives back. Null
    text counts as empty.
    """

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = load_byte_bpe(vocabulary)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids, decoded = bpe.encode(text), hashlib.sha256()
                for piece in bpe.decode_stream(ids[at:at + _DECODED_IDS] for at in range(0, len(ids), _DECODED_IDS)):
                    decoded.update(piece.encode())
                rows.append((len(ids), hashlib.sha256(ids).hexdigest(), decoded.hexdigest()))
            counts = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            yield pd.concat([batch[["doc_id"]].reset_index(drop=True), counts], axis=1)

    return docs.select("doc_id", whole_text().alias("text")).mapInPandas(digest, _ENCODED_SCHEMA)


def tokenized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents with the 50k byte-level vocabulary, decode them again and digest both."""
    return encode_digests(read_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.tiktoken"))
