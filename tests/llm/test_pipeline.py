"""The corpus pipeline on a small made-up corpus, with documents whose fate is known."""

import os

import numpy as np

import corpus_pipeline
from tillroll.session import ship_package


def test_known_documents_through_all_stages(spark, scratch):
    rng = np.random.default_rng(2)
    words = ["".join(rng.choice(list("aeioulmnrst"), 6)) for _ in range(400)]

    def prose(size=120):
        return " ".join(rng.choice(words, size))

    texts = [prose() for _ in range(400)]
    toxic = np.arange(400) % 4 == 0
    texts = [f"{text} you idiot {prose(20)}" if bad else text for text, bad in zip(texts, toxic)]
    clean = prose(300)
    planted = {1000: clean, 1001: clean.upper(), 1002: clean + " end", 1003: prose() + " you idiot " + prose(), 1004: None, 1005: "",
               1006: "call +1 (017) 555-0199 or 017 555 0199 " + prose()}
    rows = [(i, text, "en", None, 1) for i, text in [*enumerate(texts), *planted.items()]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(
        os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(i, 1, int(bad)) for i, bad in enumerate(toxic)], "doc_id long, quality int, toxic int").write.parquet(
        os.path.join(scratch, "labels.parquet"))

    ship_package(spark)
    docs, kept = spark.read.parquet(os.path.join(scratch, "documents.parquet")), []
    columns = docs.columns
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        path = os.path.join(scratch, f"stage-{number}")
        stage(spark, docs, scratch).write.parquet(path)
        docs = spark.read.parquet(path)
        assert name == "packing" or docs.columns == columns
        kept.append({row.doc_id for row in docs.select("doc_id").collect()})
    not_toxic, no_copies, no_near_copies, masked, packed = kept
    harmless = set(np.flatnonzero(~toxic).tolist())
    assert 1003 not in not_toxic and {1000, 1001, 1002, 1006} <= not_toxic
    assert len(harmless & not_toxic) > 0.98 * len(harmless) and len(not_toxic & set(np.flatnonzero(toxic).tolist())) < 5
    # The copy with the largest number stays, then one of the near copies; empty texts are copies of each other.
    assert no_copies == not_toxic - {1000, 1004} and no_near_copies & {1001, 1002} == {1001}
    assert masked == no_near_copies == packed
    texts = {row.doc_id: row.text for row in spark.read.parquet(os.path.join(scratch, "stage-3")).collect()}
    assert "0199" not in texts[1006] and texts[1006].count("<phone>") == 2 and texts[1001] == clean.upper()
    assert corpus_pipeline.run(spark, scratch).count() == docs.count()
