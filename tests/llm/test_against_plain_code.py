"""Corpus operators against plain code that does the same without Spark or shortcuts. All texts are made up."""

import random
import re
from itertools import product, takewhile

import numpy as np

from tillroll.llm import chat_format, pii, quality_rules

BLANK = r"[^\x20\x09-\x0D]+"


def _counts(text):
    words = re.findall(BLANK, text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    again = {i + shift for i, window in enumerate(windows) if windows.count(window) > 1 for shift in range(3)}
    lines = [line for line in text.split("\n") if re.search(BLANK, line)]
    duplicates = sum(line in lines[:i] for i, line in enumerate(lines))
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), duplicates, len(again), failed


def test_quality_counts(spark):
    rng = random.Random(2)
    parts = ["one", "two", "three", "é", "#x", "a|b", " ", "日本", "4%", "\x1c"]
    texts = ["".join(rng.choice(parts[:size]) + rng.choice([" ", "\n", "\t", " \n\n", "\r"]) for _ in range(rng.randrange(150)))
             for size in (2, 4, 10) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    field = quality_rules.train_line_field(docs.limit(0).selectExpr("*", "1 AS quality"))
    for row in quality_rules.judge_texts(docs, field).collect():
        got = row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words, row.base_failed
        assert got == _counts(texts[row.doc_id]) and not (row.base_failed and row.kept)


def _passes_luhn(digits):
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def _patterns(text):
    def digits(match):
        return re.sub("[^0-9]", "", match[0])

    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and _passes_luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    return sorted((m.start(), kind, m.end()) for kind, (form, holds) in enumerate(checks) for m in re.finditer(form, text) if holds(m))


def test_personal_data_patterns():
    rng = random.Random(4)
    parts = ["a", "@", "b.c", ".", "-", "10", "255", "256", "0", "+1", "(", ")", " ", "4111 1111 1111 1111", "37828", "2246310005", "é",
             "@x.y", "12.3.4.5", "017", "555-0199", "\n", "%"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert [tuple(span) for span in pii.pattern_spans(text)] == _patterns(text), text


def test_field_gives_exact_chances_without_loops():
    rng = np.random.default_rng(7)
    field = pii.SkipChainField(rng.normal(size=(15, 5)), rng.normal(size=(5, 5)), rng.normal(size=(5, 5)), np.zeros(5))
    text = "12345678 x 22345679, 3.3.3.3.1234 y (4)4445-666"
    sites = pii.open_sites(text, [])
    assert len(sites) == 4
    looks = [pii.site_features(text, *site) @ field.look for site in sites]
    chances = np.zeros((4, 5))
    for labels in product(range(5), repeat=4):
        score = sum(look[label] for look, label in zip(looks, labels)) + sum(field.chain[pair] for pair in zip(labels, labels[1:]))
        chances[range(4), labels] += np.exp(score)
    assert np.allclose(field.label(text, [], sites), chances / chances.sum(1, keepdims=True), atol=2e-3)


def _rendered(turns):
    text, learnt = "", []
    for role, words in turns:
        text += f"{chat_format.TURN_START}{role}\n"
        start = len(text)
        text += words + chat_format.TURN_END
        if role == "assistant":
            learnt.append((start, len(text)))
    return text, learnt


def test_preference_pairs(spark):
    rng = random.Random(6)
    rows, expected = [], {}
    for pair in range(200):
        sides = [[(rng.choice(["user", "assistant"]), rng.choice(["", "Hi", "é 日本", "ok\n"])) for _ in range(rng.randrange(1, 5))]
                 for _ in range(2)]
        if pair % 2:
            sides[1][:2] = sides[0][:2]
        rows += [(pair, side == 0, place, *turn) for side in (0, 1) for place, turn in enumerate(sides[side])]
        shared = sum(1 for _ in takewhile(lambda turns: turns[0] == turns[1], zip(*sides)))
        expected[pair] = (shared, _rendered(sides[0][:shared])[0], *_rendered(sides[0][shared:]), *_rendered(sides[1][shared:]))
    turns = spark.createDataFrame(rows, "pair_id long, preferred boolean, turn int, role string, text string")
    got = {row.pair_id: (row.shared_turns, row.prompt, row.chosen, [tuple(span) for span in row.chosen_learnt], row.rejected,
                         [tuple(span) for span in row.rejected_learnt]) for row in chat_format.format_preferences(turns).collect()}
    assert got == expected
    assert chat_format.format_preferences(turns.limit(0)).count() == 0
