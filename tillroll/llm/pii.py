"""Personal data: patterns first, then a skip-chain conditional random field for what they leave open.

Patterns find complete e-mail addresses, IP addresses, card and phone numbers.
Whatever else looks like an identifier is an open site. A conditional random
field labels the sites of a document together: neighbouring sites share a
potential, and so do distant sites with the same characters or the same last
digits, however they are written. Loopy message passing carries what one
mention makes certain to all others, so a number that is given in full once is
also found where it is written carelessly.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import read_documents, training_sample, whole_text

KINDS = ("email", "ip", "card", "phone")
MIN_CERTAINTY = 0.9
TRAINING_DOCUMENTS = 4000
TRAINING_CHARS = 20_000

_OTHER = len(KINDS)
_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Number-like stretches with at least seven characters, where patterns may have missed something.
# After a blank only a short group goes on with the same number.
_NUMBER = re.compile(r"[+(]?[0-9][0-9().-]*(?:\x20[0-9(][0-9().-]{0,8}(?![0-9]))*")
_SAME_DIGITS = 7
_STILL = 1e-3
_SPANS_SCHEMA = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(re.findall("[0-9]", text))


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right. The part before an @ is found from the @, so long runs are read once."""
    lowest, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = lowest + len(text[lowest:at].rstrip(_LOCAL_PART))
        lowest = at + 1
        if domain and start < at:
            yield start, domain.end()
            lowest = domain.end()
        at = text.find("@", lowest)


def pattern_spans(text: str) -> list[Span]:
    """All complete identifiers, by start and then kind."""
    spans = [Span(start, 0, end) for start, end in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part) <= 255 for part in match[0].split(".")):
            spans.append(Span(match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = _digits(match[0]) if match.end() - match.start() < 40 else ""
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append(Span(match.start(), 2, match.end()))
    if "+" in text:
        spans += [Span(match.start(), 3, match.end()) for match in _PHONE.finditer(text)
                  if 10 <= len(_digits(match[0])) <= 15]
    return sorted(spans)


def open_sites(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """Stretches that look like identifiers and touch no known span."""
    sites, taken = [], iter([*known, Span(len(text) + 1, 0, len(text) + 1)])
    span = next(taken)
    for match in _NUMBER.finditer(text):
        start, end = match.start(), match.start() + len(match[0].rstrip(".(-"))
        while span.end <= start:
            span = next(taken)
        if end <= span.start and len(_digits(text[start:end])) >= _SAME_DIGITS:
            sites.append((start, end))
    return sites


def site_features(text: str, start: int, end: int) -> np.ndarray:
    """What a site looks like by itself: digits, grouping and the marks in and around it."""
    site = text[start:end]
    groups, digits = re.split("[^0-9]+", site.strip("+(")), len(_digits(site))
    around = text[max(start - 1, 0):start] + text[end:end + 1]
    row = [1, digits <= 9, 10 <= digits <= 13, 14 <= digits <= 19, digits > 19, "." in site, "-" in site, " " in site,
           "(" in site, site[0] == "+", len(groups) == 1, len(groups) == 4, max(map(len, groups)) <= 4,
           any(map(str.isalpha, around)), "@" in site]
    return np.array(row, float)


def _name_of(site: str) -> str:
    """What sites that mean the same have in common: the last digits, or else the letters without case."""
    return _digits(site)[-_SAME_DIGITS:] if "@" not in site else site.lower()


class SkipChainField:
    """Weights of the field: looks, neighbours in the text, and mentions of the same thing."""

    def __init__(self, look: np.ndarray, chain: np.ndarray, skip: np.ndarray, share: np.ndarray):
        self.look, self.chain, self.skip, self.share = look, chain, skip, share

    def label(self, text: str, known: list[Span], sites: list[tuple[int, int]]) -> np.ndarray:
        """Chance of each kind (last: none) for each open site, by loopy sum-product message passing.

        Known spans take part with their kind fixed. A site is joined to its
        neighbour, and all mentions of the same thing to one node that stands
        for it, so the number of links grows with the number of sites only. A
        known mention fixes that node too: no number of careless mentions
        outvotes it. Messages are passed until they stop changing.
        """
        nodes = sorted([(span.start, span.end, span.kind) for span in known] + [(*site, None) for site in sites],
                       key=lambda node: node[:2])
        names = [_name_of(text[start:end]) for start, end, _ in nodes]
        mentions = {name: n for name, n in Counter(names).items() if n > 1}
        things = {name: len(nodes) + i for i, name in enumerate(mentions)}
        own = np.zeros((len(nodes) + len(things), _OTHER + 1))
        own[len(nodes):] = self.share
        links, potentials, fixed = [], [], {}
        for i, (start, end, kind) in enumerate(nodes):
            own[i] = site_features(text, start, end) @ self.look if kind is None else np.where(
                np.arange(_OTHER + 1) == kind, 0, -50)
            if i:
                links.append((i - 1, i))
                potentials.append(self.chain)
            if names[i] in things:
                links.append((things[names[i]], i))
                potentials.append(self.skip)
                if kind is not None:
                    fixed.setdefault(things[names[i]], set()).add(kind)
        for thing, kinds in fixed.items():
            own[thing, [kind for kind in range(_OTHER + 1) if kind not in kinds]] = -1e6
        if links:
            ends, potential = np.array(links), np.array(potentials)
            source, target = np.concatenate([ends, ends[:, ::-1]]).T
            potential = np.concatenate([potential, potential.transpose(0, 2, 1)])
            back = np.roll(np.arange(len(source)), len(ends))
            # A thing hears the mean of its mentions: writing a number often makes it no more personal.
            heard = np.concatenate([np.ones(len(nodes)), 1 / np.array([1, *mentions.values()])[1:]])[target][:, None]
            messages = np.zeros((len(source), _OTHER + 1))
            step, least, waited, change = 1.0, np.inf, 0, np.inf
            while change > _STILL:
                total = own.copy()
                np.add.at(total, target, messages * heard)
                sent = (total[source] - (messages * heard)[back])[:, :, None] + potential
                new = np.logaddexp.reduce(sent, axis=1)
                new -= new.max(1, keepdims=True)
                change = step * np.abs(new - messages).max()
                messages = messages + step * (new - messages)
                # Messages that go round in circles take smaller and smaller steps, so they come to rest too.
                waited = 0 if change < least else waited + 1
                least = min(least, change)
                if waited == 20:
                    step, waited = step / 2, 0
            np.add.at(own, target, messages)
        chance = np.exp(own - own.max(1, keepdims=True))
        return (chance / chance.sum(1, keepdims=True))[[i for i, node in enumerate(nodes) if node[2] is None]]


def train_field(texts: list[str], steps: int = 300) -> SkipChainField:
    """Learn from what the patterns find: how each kind looks, what follows what, and how alike mentions are.

    A site that matches no pattern counts as none of the kinds, unless it names
    something that a pattern found elsewhere in the text: what such sites are is
    for the field to say, so nothing is learnt from them. Numbers without the
    mark of their kind, a plus or dots, serve as examples of none: any number
    may look like that. Mentions of one thing are taken to be of one kind far
    more often than looks can be sure of anything.
    """
    looks, kinds = [np.zeros(15)], [_OTHER]
    chain, skip = np.ones((_OTHER + 1, _OTHER + 1)), np.ones((_OTHER + 1, _OTHER + 1)) + 1e6 * np.eye(_OTHER + 1)
    for text in texts:
        known = pattern_spans(text)
        named = {_name_of(text[span.start:span.end]) for span in known}
        nodes = sorted([*known, *(Span(start, _OTHER, end) for start, end in open_sites(text, known)
                                  if _name_of(text[start:end]) not in named)])
        looks += [site_features(text, node.start, node.end) for node in nodes]
        kinds += [node.kind for node in nodes]
        bare = [text[span.start:span.end].replace("+", "").replace(".", " ") for span in known if KINDS[span.kind] in ("ip", "phone")]
        looks += [site_features(site, 0, len(site)) for site in bare]
        kinds += [_OTHER] * len(bare)
        for before, after in zip(nodes, nodes[1:]):
            chain[before.kind, after.kind] += 1
        last = {}
        for node in nodes:
            name = _name_of(text[node.start:node.end])
            if name in last:
                skip[last[name], node.kind] += 1
            last[name] = node.kind
    rows, truth = np.array(looks), np.eye(_OTHER + 1)[kinds]
    weights = np.zeros((rows.shape[1], _OTHER + 1))
    for _ in range(steps):
        chance = np.exp(rows @ weights - (rows @ weights).max(1, keepdims=True))
        weights += rows.T @ (truth - chance / chance.sum(1, keepdims=True)) / len(rows) - 1e-3 * weights
    # Potentials say how much more often two kinds meet than their shares would make them.
    return SkipChainField(weights, *(np.log(n * n.sum() / n.sum(1, keepdims=True) / n.sum(0)) for n in (chain, skip)),
                          np.log(skip.sum(1) / skip.sum()))


def fit_field(docs: DataFrame, max_documents: int = TRAINING_DOCUMENTS,
              max_chars: int = TRAINING_CHARS) -> SkipChainField:
    """Train on at most ``max_documents`` texts with digits, up to ``max_chars`` long, chosen by a hash of ``doc_id``."""
    usable = docs.filter(F.col("text").rlike("[0-9]{3}") & (F.length("text") <= max_chars))
    rows = training_sample(usable.select("doc_id", "text"), max_documents).select("text").collect()
    return train_field([row["text"] for row in rows])


def find_spans(text: str, field: SkipChainField, min_certainty: float = MIN_CERTAINTY) -> tuple[list[Span], list[Span]]:
    """Pattern spans of a whole text, and all spans: these and the open sites that are almost surely personal."""
    known = pattern_spans(text)
    sites = open_sites(text, known)
    if not sites:
        return known, known
    chances = field.label(text, known, sites)
    added = [Span(start, int(chance[:_OTHER].argmax()), end) for (start, end), chance in zip(sites, chances)
             if chance[:_OTHER].max() >= min_certainty]
    return known, sorted([*known, *added])


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[span.kind]}:{span.start}:{span.end}" for span in spans)


def locate_personal_data(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """Personal data in the whole text of every row, as ``kind:start:end`` in code points.

    The counts and ``base_sha256`` cover what the patterns find; ``spans`` also
    what the field adds. Null text counts as empty and has none.
    """

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                known, spans = find_spans(text, field)
                count = Counter(span.kind for span in known)
                rows.append((*(count[kind] for kind in range(_OTHER)),
                             hashlib.sha256(_listed(known).encode()).hexdigest(), _listed(spans)))
            names = [name.split()[0] for name in _SPANS_SCHEMA.split(", ")][1:]
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(rows, columns=names, index=batch.index)], axis=1)

    return docs.select("doc_id", whole_text().alias("text")).mapInPandas(find, _SPANS_SCHEMA)


def mask_personal_data(docs: DataFrame, field: SkipChainField) -> DataFrame:
    """``docs`` with each span replaced by its kind, such as ``<phone>``; null texts and other columns stay."""

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: None if text is None else _mask(text, find_spans(text, field)[1]))

    return docs.withColumn("text", masked("text"))


def _mask(text: str, spans: list[Span]) -> str:
    parts, at = [], 0
    for span in spans:
        if span.end > at:
            # Overlapping spans leave one mark for each kind and no character of either.
            parts += [text[at:max(span.start, at)], f"<{KINDS[span.kind]}>"]
            at = span.end
    return "".join([*parts, text[at:]])


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in all documents."""
    docs = read_documents(spark, tables_dir)
    return locate_personal_data(docs, fit_field(docs))
