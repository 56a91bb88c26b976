"""Distances between sources against a plain count over all documents."""

import random
import re
from collections import Counter, defaultdict

from tillroll.llm.source_audit import compare_sources


def _by_counting(rows, min_documents, top):
    count, spread, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = ["".join(c.lower() if c < "\x80" else c for c in term) for term in found]
        groups[lang].add(source)
        count[lang, source].update(found)
        spread[lang].update(set(found))
    result = set()
    for lang, sources in groups.items():
        kept = [term for term, n in spread[lang].items() if n >= min_documents]
        whole = sum((count[lang, source] for source in sources), Counter())

        def shares(counter):
            total = sum(counter[term] for term in kept) + 5 * len(kept)
            return {term: 1 + 10**9 * (counter[term] + 5) // total for term in kept}

        of = {source: shares(count[lang, source]) for source in sources}
        overall = shares(whole)
        for source in sources:
            far = [(sum(abs(of[source][t] - of[other][t]) for t in kept), other) for other in sources - {source}]
            more = [(of[source][t] - overall[t], t) for t in kept if count[lang, source][t] and of[source][t] > overall[t]]
            for part, ranked, last in (("pair", far, None), ("term", more, top)):
                ranked.sort(key=lambda entry: (-entry[0], entry[1].encode()))
                result |= {(lang, source, part, item, value, rank + 1) for rank, (value, item) in enumerate(ranked[:last])}
    return result


def test_equals_plain_counting(spark):
    rng = random.Random(8)
    words = ["the", "The", "the,", "(the)", "end-to-end", "É", "é", "naïve", "x1y", "日本 語", "a\xa0b", "42", "--", "fin.", "Fin", "og"]
    rows = [(rng.choice([" ", "\n", "\t"]).join(rng.choices(words, weights=range(16, 0, -1), k=rng.randrange(30))),
             rng.choice(["de", "en", None]), rng.choice(["web", "books", "wiki", "", None])) for _ in range(600)]
    rows += [(None, "de", "silent"), ("", "xx", "one"), ("rare words", "xx", "two"), ("the " * 200_000, "en", "web")]
    docs = spark.createDataFrame([(*row, 1) for row in rows], "text string, lang string, source string, n int").repartition(5)
    got = [tuple(row) for row in compare_sources(docs, 20, 4).collect()]
    assert len(got) == len(set(got)) and set(got) == _by_counting(rows, 20, 4)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert compare_sources(docs).count() == 0
