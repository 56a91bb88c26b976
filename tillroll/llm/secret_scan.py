"""Finding leaked secrets: keywords first, regular expressions near them, checksums last.

An Aho-Corasick automaton reads every text once and reports where a keyword
stands. Only there is a regular expression tried, anchored at the keyword, so a
text without keywords costs no more than that one pass. Tokens whose issuers
build a checksum into them are kept only if it is right.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.common import read_documents, whole_text

MIN_HEX = 24
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

_LOWER = bytes(byte + 32 if 65 <= byte <= 90 else byte for byte in range(256))
_HEX_OR_NOT = bytes(ord("0") if byte in b"0123456789abcdef" else ord(" ") for byte in range(256))
_FOUND_SCHEMA = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def has_crc32(token: bytes) -> bool:
    """Whether the last six characters are the CRC-32 of those after the prefix, written to base 62."""
    body, number = token[token.index(b"_") + 1:-6], 0
    for digit in token[-6:].decode():
        number = number * 62 + BASE62.index(digit)
    return number == zlib.crc32(body)


def has_double_sha256(key: bytes) -> bool:
    """Whether a base-58 key of 82 bytes ends with the first four bytes of its doubled SHA-256."""
    number = 0
    for digit in key.decode():
        number = number * 58 + BASE58.index(digit)
    if number >> 8 * 82:
        return False
    data = number.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


class Kind(NamedTuple):
    """A kind of secret: the keywords it starts with (in lower case), its form, and what else must hold."""

    name: str
    keywords: tuple[str, ...]
    form: re.Pattern
    holds: object


KINDS = (
    Kind("assign", ("password", "passwd", "secret", "token", "api_key", "apikey"),
         re.compile(rb"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"),
         lambda match: len(match[1]) >= 6),
    Kind("access", ("akia",), re.compile(rb"AKIA[A-Z0-9]+"), lambda match: len(match[0]) >= 20),
    # Looked up in a text that only tells hexadecimal digits from others: the keyword is where a long run begins.
    Kind("hex", (" " + "0" * MIN_HEX,), re.compile(rb"[0-9a-f]+"), lambda match: True),
    Kind("github", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(rb"gh[pousr]_[0-9A-Za-z]{36}(?![0-9A-Za-z])"),
         lambda match: has_crc32(match[0])),
    Kind("npm", ("npm_",), re.compile(rb"npm_[0-9A-Za-z]{36}(?![0-9A-Za-z])"), lambda match: has_crc32(match[0])),
    Kind("wallet", ("xprv",), re.compile(rb"xprv[%b]{107}(?![0-9A-Za-z])" % BASE58.encode()),
         lambda match: has_double_sha256(match[0])),
)
BASE_KINDS = 3


@lru_cache(1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for number, kind in enumerate(KINDS):
        for keyword in kind.keywords:
            automaton.add_word(keyword, (number, len(keyword)))
    automaton.make_automaton()
    return automaton


def _keyword_places(data: bytes) -> dict[int, list[int]]:
    """For each kind that may occur, the bytes where its keywords start."""
    places = defaultdict(list)
    # One character per byte, so places are byte offsets. The blank in front lets a run begin with the text.
    for folded in (data.translate(_LOWER), b" " + data.translate(_HEX_OR_NOT)):
        for last, (kind, length) in _automaton().iter(folded.decode("latin-1")):
            places[kind].append(last - length + 1)
    return places


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret in a whole text, in code points, by start and then kind.

    Of one kind, matches don't overlap and are taken from the left; a match that
    fails its check is passed over as a whole.
    """
    data = text.encode("utf-8", "surrogatepass")
    found = []
    for number, starts in _keyword_places(data).items():
        free = 0
        for start in sorted(starts):
            match = KINDS[number].form.match(data, start) if start >= free else None
            if match:
                free = match.end()
                if KINDS[number].holds(match):
                    found.append((start, number, free))
    if found and len(data) > len(text):
        # Secrets are ASCII, so only what stands before them sets code points apart from bytes.
        points, at, seen = {}, 0, 0
        for start in sorted({start for start, _, _ in found}):
            seen += len(data[at:start].decode("utf-8", "surrogatepass"))
            points[start], at = seen, start
        found = [(points[start], number, points[start] + end - start) for start, number, end in found]
    return sorted(found)


def _listed(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[number].name}:{start}:{end}" for start, number, end in spans)


def locate_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in the whole text of every row, as ``kind:start:end`` in code points.

    The counts and ``base_sha256`` cover assigned values, access keys and long
    hexadecimal strings; ``spans`` also lists tokens that carry a right
    checksum. A null text counts as empty and has none. Repeated rows are
    scanned each for itself, other columns are not read.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in _FOUND_SCHEMA.split(", ")][1:]
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = find_secrets(text)
                base = [span for span in spans if span[1] < BASE_KINDS]
                counts = [sum(number == kind for _, number, _ in base) for kind in range(BASE_KINDS)]
                rows.append((*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)))
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(rows, columns=names, index=batch.index)], axis=1)

    return docs.select("doc_id", whole_text().alias("text")).mapInPandas(scan, _FOUND_SCHEMA)


def leaked_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find secrets in all documents."""
    return locate_secrets(read_documents(spark, tables_dir))
