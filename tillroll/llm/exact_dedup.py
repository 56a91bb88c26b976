"""Exact deduplication with the state of a stream: what has been seen stays known, on disk and for good.

Documents arrive as a stream of digests. Structured Streaming keeps, for every
digest ever seen, the stable identifier and the storage place of the document
that stays, in RocksDB and without expiry, so later arrivals meet earlier ones
at any distance. Equal digests are only a hint: texts behind a digest that
occurred more than once are compared in full.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import located, read_documents, store, stored, whole_text
from tillroll.session import checkpoint_dir

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Without this every state partition reserves several megabytes, however little it holds.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised_text() -> Column:
    """Whole text with A to Z lower-cased and everything else as it is; null counts as empty."""
    return F.translate(whole_text(), _UPPER, _LOWER)


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def remember_stream(arrivals: DataFrame, state_dir: str) -> None:
    """Run the stream ``arrivals`` (digest, doc_id, _file, _row) through the keyed state until it is used up.

    Started again with the same ``state_dir``, it goes on where it stopped and
    still knows every earlier digest. Each batch writes the entries that it
    changed to its own folder, replaced as a whole when the batch runs again.
    """
    place = F.struct("doc_id", "_file", "_row")
    known = arrivals.groupBy("digest").agg(F.max(place).alias("keep"), F.count(F.lit(1)).alias("group_size"))

    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{state_dir}/changes/batch={batch}")

    with _settings(arrivals.sparkSession, _DISK_STATE):
        (known.writeStream.outputMode("update").foreachBatch(write).trigger(availableNow=True)
         .option("checkpointLocation", f"{state_dir}/progress").start().awaitTermination())


def remembered(spark: SparkSession, state_dir: str) -> DataFrame:
    """The latest entry of every digest: ``digest``, ``keep`` (doc_id, _file, _row) and ``group_size``."""
    schema = "digest string, keep struct<doc_id: long, _file: string, _row: long>, group_size long, batch int"
    changes = spark.read.schema(schema).parquet(f"{state_dir}/changes")
    latest = F.max_by(F.struct("keep", "group_size"), "batch").alias("entry")
    return changes.groupBy("digest").agg(latest).select("digest", "entry.*")


def find_copies(placed: DataFrame, digest_of: Callable[[Column], Column] = sha256) -> DataFrame:
    """For every row, the row that stays of all rows with the same normalised text.

    ``placed`` comes from :func:`tillroll.llm.common.located` and has a
    ``doc_id`` and a ``text``. Returns ``doc_id``, ``keep_id``, ``group_size``,
    ``kept``, ``digest`` and the row's place. The largest ``doc_id`` stays; of
    rows that share it, the one stored last, so exactly one row of a group is
    kept. A null ``doc_id`` counts as the smallest. ``digest_of`` may be weak:
    texts that merely share a digest are told apart by their bytes.
    """
    spark = placed.sparkSession
    rows = placed.select(F.col("row.doc_id").cast("long").alias("doc_id"), F.col("row.text").alias("text"),
                         "_file", "_row").withColumn("text", normalised_text())
    arrivals = store(rows.select("doc_id", "_file", "_row", digest_of(F.col("text")).alias("digest")), "arrivals")
    seen = spark.read.schema("doc_id long, _file string, _row long, digest string").parquet(arrivals)
    state_dir = f"{checkpoint_dir(spark)}/corpus/seen-{uuid.uuid4().hex}"
    remember_stream(spark.readStream.schema(seen.schema).parquet(arrivals), state_dir)
    known = stored(remembered(spark, state_dir), "seen")

    # Full comparison on hits. Equal texts of one task meet before the shuffle, so a group of
    # copies costs one row per task, however many copies it has.
    hits = seen.join(known.filter("group_size > 1").select("digest"), "digest").select("_file", "_row", "digest")
    texts = rows.join(hits, ["_file", "_row"])
    differing = texts.groupBy("digest", "text").agg(F.count(F.lit(1)).alias("n")).groupBy("digest").agg(
        F.count(F.lit(1)).alias("texts"))
    clashes = stored(differing.filter("texts > 1").select("digest"), "clashes")
    decided = seen.join(known, "digest")
    if not clashes.isEmpty():
        clashing = texts.join(clashes, "digest")
        exact = clashing.groupBy("digest", "text").agg(
            F.max(F.struct("doc_id", "_file", "_row")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
        decided = decided.join(clashes, "digest", "left_anti").unionByName(
            clashing.join(exact, ["digest", "text"]).select(*decided.columns))
    kept = (F.col("keep._file") == F.col("_file")) & (F.col("keep._row") == F.col("_row"))
    return decided.select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", kept.alias("kept"),
                          "digest", "_file", "_row")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    placed = located(docs)
    kept = find_copies(placed).filter("kept").select("_file", "_row")
    return placed.join(kept, ["_file", "_row"], "left_semi").select("row.*")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which row of ``documents`` stays for each group of texts equal but for the case of A to Z."""
    found = find_copies(located(read_documents(spark, tables_dir)))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
