"""Corpus operators against brute force, round trips and the libraries they must agree with, odd rows included."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm import (byte_bpe, chat_format, exact_dedup, packing, pii, quality_classifier, quality_rules, simhash,
                          toxicity)
from tillroll.llm.common import located, tokenizer_file, training_sample

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, digest string"
WORDS = "the quick brown fox jumps over a lazy dog near some river bank while birds sing old songs again".split()


def _prose(seed, words=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(words))


# Made up for the test: nulls, empty and blank texts, repeated rows, copies, odd characters, one long text.
TEXTS = [None, "", " \n\t ", "Hello World", "hello world", "HELLO WORLD", "É é \x1c ½ 😀​'ll 12,5!!", _prose(1), _prose(1),
         _prose(1) + " x", _prose(2) + "\n" + _prose(1), "ab " * 200, "word " * 30_000, _prose(3), _prose(3).upper()]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, None, "a" if i % 2 else None, None, "x", None) for i, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_byte_bpe_agrees_with_the_library(docs, empty):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path),
                                special_tokens={})
    for row in byte_bpe.encode_digests(docs, path).collect():
        text = TEXTS[row.doc_id] or ""
        ids = np.array(library.encode_ordinary(text), "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert byte_bpe.encode_texts(empty, path).count() == 0


def test_streaming_decode_equals_decoding_at_once():
    bpe, rng = byte_bpe.load_byte_bpe(tokenizer_file("byte_bpe_50k.tiktoken")), random.Random(5)
    for _ in range(2000):
        ids = [rng.randrange(256 if rng.random() < 0.8 else 50_000) for _ in range(8)]
        assert "".join(bpe.decode_stream([ids[:3], [], ids[3:]])) == bpe.decode(ids).decode("utf-8", "replace")


def test_packing_keeps_every_token_and_fills_sequences(docs, empty):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    places = packing.pack_documents(docs, path, 64).toPandas()
    for row in places.itertuples():
        ids = np.array(library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [1], "<u4")
        assert zlib.crc32(ids[row.start:row.start + row.length].tobytes()) == row.ids_crc32
    assert packing.pack_documents(empty, path).count() == 0
    for _, rows in places.sort_values("offset").groupby("sequence_id"):
        assert list(rows["offset"]) == list(rows["length"].cumsum() - rows["length"])
        assert rows["length"].sum() <= 64


def test_plan_equals_best_fit_decreasing_piece_by_piece():
    rng = random.Random(9)
    for _ in range(50):
        lengths = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 60))), reverse=True)
        room = []
        for length in lengths:
            fitting = [left for left in room if left >= length]
            if fitting:
                room.remove(min(fitting))
            room.append((min(fitting) if fitting else 20) - length)
        plan = packing.plan_bins({length: lengths.count(length) for length in set(lengths)}, 20)
        used = {first + i // each for length, runs in plan.items()
                for (start, first, _, each), (end, *_) in zip(runs, [*runs[1:], (lengths.count(length),)])
                for i in range(end - start)}
        assert len(used) == len(room)


def test_exact_copies(docs, empty):
    for digest in (exact_dedup.sha256, lambda text: F.length(text).cast("string")):  # the second one clashes often
        rows = exact_dedup.find_copies(located(docs), digest).toPandas()
        assert len(rows) == len(TEXTS) + 1 and rows["kept"].sum() == len({(text or "").lower() for text in TEXTS})
        keep = rows.groupby("doc_id")["keep_id"].first()
        assert (keep[3], keep[4], keep[0], keep[7], keep[13]) == (5, 5, 1, 8, 14)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == rows["kept"].sum()
    assert exact_dedup.drop_copies(empty).count() == 0


def test_near_copies_against_all_pairs(spark, docs, empty):
    rng = random.Random(4)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [value ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 5))}) for value in values for _ in range(4)]
    signed = np.unique(np.array(values, np.uint64)).view(np.int64)
    links = simhash.link_fingerprints(spark.createDataFrame([(int(v),) for v in signed], "fingerprint long"))
    roots = {row.node: row.root for row in simhash.connected_components(links).collect()}
    expected = {int(v): int(v) for v in signed}
    for _ in signed:
        for v in signed:
            near = signed[np.bitwise_count((signed ^ v).view(np.uint64)) <= 4]
            expected[int(v)] = min(expected[int(other)] for other in near)
        if all(expected[int(v)] == expected[root] for v, root in roots.items()):
            break
    assert all(roots.get(v, v) == root for v, root in expected.items())
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.filter("doc_id IN (7, 8, 9)").count() == 1
    assert simhash.drop_near_copies(empty).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two\tthree four five six seven"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(4)]
    expected = sum(1 << bit for bit in range(64) if sum(value >> bit & 1 for value in hashes) > 2)
    assert simhash.fingerprint(text) == expected and simhash.fingerprint(" \n") == 0


def _without_repeats(texts):
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            if data[start:start + 100] in seen:
                removed[start:start + 100] = True
            seen.add(data[start:start + 100])
        left = np.frombuffer(data, np.uint8)[~removed].tobytes()
        expected[doc_id] = (len(data), int(removed.sum()), hashlib.sha256(left).hexdigest())
    return expected


def test_quality_rules_count_and_judge(docs, empty):
    field = quality_rules.train_line_field(empty.withColumn("quality", F.lit(1)))
    rows = {row.doc_id: row for row in quality_rules.judge_texts(docs, field).collect()}
    assert rows[0].n_words == rows[1].n_words == 0 and rows[0].base_failed
    assert rows[11].n_repeat_words == 200 and not rows[11].kept and rows[7].kept
    assert quality_rules.judge_texts(empty, field).count() == 0


def test_training_sample_takes_the_smallest_hashes(spark, empty):
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id").withColumn("place", F.xxhash64("doc_id"))
    expected = {row.doc_id for row in rows.orderBy("place").limit(500).collect()}
    assert {row.doc_id for row in training_sample(rows, 500).collect()} == expected
    assert training_sample(rows, 30_000).count() == 20_000 and training_sample(empty, 5).count() == 0


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(2)
    field = quality_rules.LineField(rng.normal(size=(35, 2)), rng.normal(size=(2, 2)))
    features = rng.integers(35, size=(6, 7))
    scores = field.emission[features].sum(1)
    every = [[number >> i & 1 for i in range(6)] for number in range(64)]
    best = max(every, key=lambda labels: sum(scores[i, label] for i, label in enumerate(labels))
               + sum(field.transition[a, b] for a, b in zip(labels, labels[1:])))
    assert field.decode(features).tolist() == best


def test_network_gradient_and_scores(docs, empty):
    net = toxicity.ToxicityNet(["a", "b"])
    net.weights = {name: value.astype(float) for name, value in net.weights.items()}
    words, windows = np.array(["a", "b", "ccc"], object), np.array([[0, 1, 2, -1], [2, 2, 0, 1], [1, -1, -1, -1]]).T

    def loss():
        chance = 1 / (1 + np.exp(-net._forward(net._inputs(words)[0], windows)[0]))
        return -np.log(np.where([1, 0, 1], chance, 1 - chance)).mean()

    for name, slope in net.slopes(words, windows, np.array([1, 0, 1])).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        net.weights[name][at] += 1e-3
        above = loss()
        net.weights[name][at] -= 2e-3
        assert abs((above - loss()) / 2e-3 - slope[at]) < 1e-4, name
        net.weights[name][at] += 1e-3
    scores = toxicity.score_toxicity(docs, net).toPandas()["score"]
    assert len(scores) == len(TEXTS) + 1 and scores.between(0, 1).all()
    assert toxicity.drop_toxic(empty, net).count() == toxicity.drop_toxic(empty, None).count() == 0
    with pytest.raises(ValueError):
        toxicity.drop_toxic(docs, None)


def test_insults_count_wherever_they_stand_in_a_word():
    # Made-up texts; those without blanks stand for scripts that have none.
    rng = np.random.default_rng(1)
    plain = ["".join(rng.choice(list("aeioulmnrst"), 5)) for _ in range(60)]
    texts = [" ".join(rng.choice(plain, 30)) for _ in range(400)]
    toxic = np.arange(400) % 2
    insert = ["".join(rng.permutation([*rng.choice(plain, 2), "idiot" if bad else rng.choice(plain)])) for bad in toxic]
    texts = [f"{text[:50]} {word} {text[50:]}" for text, word in zip(texts, insert)]
    texts = [text.replace(" ", "") if i % 4 > 1 else text for i, text in enumerate(texts)]
    net = toxicity.train_network(texts, toxic)
    run = "".join(rng.choice(plain, 30)).replace(" ", "")
    scores = net.score(["thisisalongstartnice", "thisisalongstartidiot", run, run[:70] + "idiot" + run[70:]])
    assert (scores >= toxicity.THRESHOLD).tolist() == [False, True, False, True]
    assert toxicity.split_words("ab " + "x" * 17) == ["ab", "x" * 16, "x" * 9]
    few = toxicity.train_network(["a b c", "you idiot", "d e f", "g h i"], np.array([0, 1, 0, 0]), rounds=(5,))
    assert np.isfinite(few.score(["", "x"])).all()


def test_classifiers_on_held_out_labels(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    rows = toxicity.toxicity_scores(spark, tables).filter("held_out").join(labels, "doc_id").toPandas()
    assert (rows["predicted"] == rows["toxic"]).mean() > 0.93
    assert rows[rows["toxic"] == 1]["predicted"].mean() > 0.6
    rows = quality_classifier.scored_documents(spark, tables).join(labels, "doc_id").toPandas()
    assert (rows["predicted"] == rows["quality"]).mean() > 0.9


def test_classifier_on_odd_rows(docs, empty):
    assert {row.score for row in quality_classifier.score_quality(docs, None).collect()} == {0.5}
    assert quality_classifier.score_quality(empty, None).count() == 0


def test_few_labels_among_many_documents_are_learnt_from(spark):
    # Made up for the test: one document in a hundred has a label, fewer than a sample of all would hold.
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "Good long words. " * 9).otherwise("$$$ BUY ### NOW ").alias(
            "text"), F.lit("en").alias("lang"), (F.col("id") % 2).cast("string").alias("source"), F.lit(9).alias("n_chars"))
    labels = rows.filter("doc_id % 101 = 0").select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    weights = quality_classifier.fit_views(rows, labels, max_documents=20)
    scores = quality_classifier.score_quality(rows, weights).toPandas()
    assert (scores["predicted"] == 1 - scores["doc_id"] % 2).all()


def test_surest_documents_are_found_among_all(spark):
    number = F.col("id").cast("int")
    rows = spark.range(500).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a "), number).alias("text"), F.col(
        "id").cast("string").alias("lang"), F.lit("x").alias("source"), F.lit(5).alias("n_chars"))
    by_length = np.zeros(quality_classifier._TEXT_VIEW)
    by_length[len(quality_classifier._MARKS) + 3] = 1
    surest = quality_classifier.surest_of(quality_classifier._with_views(rows.repartition(7)), 10)
    for chosen in ([*range(5), *range(495, 500)], [*range(5, 10), *range(490, 495)]):
        views, labels = surest([by_length, np.zeros(129)], 0.5)[1]
        assert labels.tolist() == [0] * 5 + [1] * 5
        assert (views == [quality_classifier.metadata_view(str(i), "x", 5) for i in chosen]).all()


def test_personal_data_is_consistent_within_a_document(spark, docs, empty):
    # Made-up numbers and addresses.
    text = "call +1 (017) 555-7713 or later 017 555 7713, not 123 456 7890. a.b@x.example 10.0.0.1 10.0.0.999"
    field = pii.train_field([text, "mail c@d.example", "4111 1111 1111 1111"] * 50)
    known, spans = pii.find_spans(text, field)
    assert [pii.KINDS[span.kind] for span in known] == ["phone", "email", "ip"]
    assert "017 555 7713" in [text[span.start:span.end] for span in spans]
    rows = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    masked = {row.doc_id: row.text for row in pii.mask_personal_data(rows, field).collect()}
    assert masked[2] is None and "7713" not in masked[1] and "<email>" in masked[1]
    assert pii.locate_personal_data(docs, field).count() == len(TEXTS) + 1
    assert pii.locate_personal_data(empty, field).count() == 0


def test_one_full_number_is_found_in_all_its_careless_mentions():
    # Made-up numbers.
    text = "call +1 (017) 555-7713 or later 017 555 7713, not 123 456 7890. a.b@x.example 10.0.0.1 10.0.0.999"
    field = pii.train_field([text, "mail c@d.example", "4111 1111 1111 1111"] * 50)
    text = "call +1 (017) 555-7713" + " or 017 555 7713, not 123 456 7890" * 60
    found = [text[span.start:span.end] for span in pii.find_spans(text, field)[1]]
    assert found == ["+1 (017) 555-7713"] + ["017 555 7713"] * 60


def test_ordinary_numbers_stay(spark, data_dir):
    # Made-up numbers; the field has learnt from a whole corpus.
    field = pii.fit_field(spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")))
    full = "call +1 (017) 555-7713"
    for text in ("123 456 7890", "not 123 456 7890 " * 12, full + ", not 123 456 7890" * 12, "10.0.0.1" + " 123 456 7890" * 30):
        known, spans = pii.find_spans(text, field)
        assert spans == known, text
    spans = pii.find_spans(full + " or 017 555 7713, not 123 456 7890" * 12, field)[1]
    assert len(spans) == 13 and {span.kind for span in spans} == {pii.KINDS.index("phone")}


def test_preference_pairs_share_their_prompt(spark):
    # Made-up turns.
    shared = [(0, "user", "Hi"), (1, "assistant", "Hello"), (2, "user", None)]
    rows = [(1, side, *turn) for side in (True, False) for turn in shared]
    rows += [(1, True, 3, "assistant", "Good"), (1, False, 3, "assistant", "Bad one"), (2, True, 0, "user", "alone")]
    rows += [(3, side, 0, "user", "same") for side in (True, False)] + [(None, True, 0, "user", "x")]
    turns = spark.createDataFrame([*rows, rows[0]], "pair_id long, preferred boolean, turn int, role string, text string")
    pairs = {row.pair_id: row for row in chat_format.format_preferences(turns).collect()}
    assert set(pairs) == {1, 3} and pairs[1].shared_turns == 3 and pairs[1].prompt.count(chat_format.TURN_START) == 3
    for side, reply in (("chosen", "Good"), ("rejected", "Bad one")):
        (span,) = pairs[1][f"{side}_learnt"]
        assert pairs[1][side][span.start:span.end] == reply + chat_format.TURN_END
    assert pairs[3].chosen == pairs[3].rejected == "" and pairs[3].chosen_learnt == []
