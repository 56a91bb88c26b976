"""How far the sources of a language differ in their words.

Texts are counted in chunks, the pieces between white space. Many chunks
recur all over the corpus, so each distinct one is taken apart into terms only
once, and its terms are joined back to wherever it was counted.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.common import read_documents, stored, whole_text

MIN_DOCUMENTS = 30
TOP_TERMS = 50
SCALE = 1_000_000_000
PSEUDO_COUNT = 5

# Letters: all of ASCII's and everything beyond ASCII.
_TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
_LOWER = bytes(byte + 32 if 65 <= byte <= 90 else byte for byte in range(256))
# Stands for the documents of a widespread word.
_MANY = -1
_BUCKET_BYTES = 6 << 20
_SLICE_CHARS = 3_000_000
_BUCKETS_SCHEMA = "bucket long, counts binary"
_PAIRS_SCHEMA = "lang string, source string, item string, value long"
_MATRIX_CELLS = 20_000


def add_up(counts: pd.DataFrame) -> pd.DataFrame:
    """One row per word and document, or per word and source where the documents are forgotten."""
    return counts.groupby(["word", "lang", "source", "doc"], observed=True, sort=False, as_index=False)["n"].sum()


def condense(counts: pd.DataFrame, min_documents: int) -> pd.DataFrame:
    """Forget the documents of widespread words in ``counts`` (``word``, ``lang``, ``source``, ``doc``, ``n``; added up).

    Once a word is known to be in ``min_documents`` documents of a language,
    only its occurrences per source matter; ``doc`` is then ``_MANY``. So the
    commonest word takes no more room than the number of sources, however many
    texts hold it.
    """
    langs = counts["lang"].cat
    held = counts["word"].cat.codes.to_numpy(np.int64) * len(langs.categories) + langs.codes.to_numpy()
    documents = np.bincount(held, np.where(counts["doc"] == _MANY, min_documents, 1))
    widespread = documents[held] >= min_documents
    return pd.concat([counts[~widespread], add_up(counts[widespread].assign(doc=_MANY))], ignore_index=True)


def _slices(texts: pd.Series) -> Iterator[slice]:
    """Runs of texts with about ``_SLICE_CHARS`` characters; a longer text is one by itself."""
    group = texts.str.len().cumsum().floordiv(_SLICE_CHARS).to_numpy()
    begin = np.flatnonzero(np.diff(group, prepend=-1))
    return map(slice, begin, [*begin[1:], len(texts)])


def _deal(counts: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """One row per bucket of words, with its part of ``counts`` as an Arrow table."""
    words = counts["word"].cat.remove_unused_categories()
    bucket = np.array([crc32(word.encode()) % buckets for word in words.cat.categories], np.int64)[words.cat.codes]
    order = np.argsort(bucket, kind="stable")
    table = pa.Table.from_pandas(counts.iloc[order], preserve_index=False).replace_schema_metadata().combine_chunks()
    numbers, begin = np.unique(bucket[order], return_index=True)
    rows = []
    for number, first, last in zip(numbers.tolist(), begin, [*begin[1:], len(order)]):
        part, sink = table.slice(first, last - first), pa.BufferOutputStream()
        # Written anew, the words are only those of this part.
        part = part.set_column(0, "word", part["word"].cast(pa.string()).dictionary_encode())
        with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as stream:
            stream.write_table(part)
        rows.append((number, sink.getvalue().to_pybytes()))
    return pd.DataFrame(rows, columns=["bucket", "counts"])


def _gather(parts: pd.Series) -> pd.DataFrame:
    tables = [pa.ipc.open_stream(part).read_all() for part in parts]
    return pa.concat_tables(tables).unify_dictionaries().combine_chunks().to_pandas()


def count_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Occurrences ``n`` per ``lang``, ``source`` and ``term``, for terms in at least ``min_documents`` documents of a language.

    Counts travel in buckets of words: first of chunks, each of which is then
    taken apart once, then of terms, whose documents are told apart there.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // _BUCKET_BYTES + 1

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole.iloc[part] for whole in batches for part in _slices(whole["text"])):
            found, times, sizes = [], [], []
            for text in batch["text"]:
                # Only ASCII white space parts bytes; other blanks belong to terms.
                own = Counter(text.encode().split())
                found.extend(own)
                times.extend(own.values())
                sizes.append(len(own))
            if found:
                codes, words = pd.factorize(np.array(found, object))
                names = [word.decode() for word in words]
                owner = np.repeat(np.arange(len(sizes)), sizes)
                counts = pd.DataFrame({"word": pd.Categorical.from_codes(codes, names), "n": times})
                for name in ("lang", "source"):
                    counts[name] = batch[name].astype("category").take(owner).array
                counts["doc"] = batch["doc"].to_numpy()[owner]
                yield _deal(condense(counts, min_documents), buckets)

    def terms(rows: pd.DataFrame) -> pd.DataFrame:
        counts = _gather(rows["counts"])
        held = [_TERM.findall(chunk.encode().translate(_LOWER).decode()) for chunk in counts["word"].cat.categories]
        sizes = np.array([len(own) for own in held])
        codes, names = pd.factorize(np.array([term for own in held for term in own] or [""], object))
        # Every count is repeated for each term of its chunk.
        chunk = counts["word"].cat.codes.to_numpy()
        again = sizes[chunk]
        place = np.arange(again.sum()) - np.repeat(np.cumsum(again) - again, again)
        number = np.repeat((np.cumsum(sizes) - sizes)[chunk], again) + place
        counts = counts.iloc[np.repeat(np.arange(len(counts)), again)]
        counts = add_up(counts.assign(word=pd.Categorical.from_codes(codes[number], names)))
        return _deal(condense(counts, min_documents), buckets)

    def totals(rows: pd.DataFrame) -> pd.DataFrame:
        counts = condense(add_up(_gather(rows["counts"])), min_documents)
        return counts[counts["doc"] == _MANY].rename(columns={"word": "term"})[["lang", "source", "term", "n"]].astype(
            {"lang": object, "source": object, "term": object})

    by_chunk = docs.withColumn("doc", F.monotonically_increasing_id()).mapInPandas(chunks, _BUCKETS_SCHEMA)
    by_term = by_chunk.groupBy("bucket").applyInPandas(terms, _BUCKETS_SCHEMA)
    return by_term.groupBy("bucket").applyInPandas(totals, "lang string, source string, term string, n long")


def _share(occurrences: Column, total: Column, terms: Column) -> Column:
    """A term's smoothed share of all occurrences in whole billionths, plus one."""
    parts = (occurrences + PSEUDO_COUNT).cast("decimal(28,0)") * SCALE
    return F.when(terms > 0, 1 + F.call_function("div", parts, (total + terms * PSEUDO_COUNT).cast("decimal(28,0)")))


def _distances(terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Summed differences between every two sources over one bucket of a language's terms."""
    sources = sources.sort_values("source", ignore_index=True)
    if terms.empty:
        shares = np.zeros((len(sources), 0), np.int64)
    else:
        column, distinct = pd.factorize(terms["term"])
        shares = np.repeat(sources["absent"].to_numpy(np.int64)[:, None], len(distinct), 1)
        shares[pd.Index(sources["source"]).get_indexer(terms["source"]), column] = terms["p"]
    names = sources["source"].to_numpy()
    parts = [pd.DataFrame({"source": name, "item": names, "value": np.abs(shares - own).sum(1)}).drop(index=i)
             for i, (name, own) in enumerate(zip(names, shares))]
    return pd.concat(parts).assign(lang=sources["lang"].iloc[0])[["lang", "source", "item", "value"]]


def compare_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Distances between the sources of a language, and the terms that set each source apart from it.

    Terms in at least ``min_documents`` documents of a language count. Rows with
    ``part`` ``pair`` rank a source's distances to all others of its language,
    those with ``term`` the up to ``top_terms`` terms that it uses more than the
    language as a whole. All figures are whole numbers. Null texts, languages
    and sources count as empty text; repeated rows are documents of their own;
    other columns are not read. A source without terms has distances only, and
    no documents give no rows.
    """
    docs = docs.select(*[whole_text(name).alias(name) for name in ("lang", "source", "text")])
    used = stored(count_terms(docs, min_documents), "terms")
    overall = used.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    languages = overall.groupBy("lang").agg(F.sum("lang_n").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = stored(
        docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"])
        .withColumn("absent", F.coalesce(_share(F.lit(0), F.col("total"), F.col("terms")), F.lit(0)).cast("long")), "sources")
    shares = stored(used.join(overall, ["lang", "term"]).join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("n"), F.col("total"), F.col("terms")).cast("long").alias("p"),
        _share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).cast("long").alias("q")), "shares")

    # A bucket's matrix of sources and terms is a good deal larger than its matrix of distances.
    sources = F.count(F.lit(1))
    least_cells = F.greatest(F.lit(_MATRIX_CELLS), 16 * sources * sources)
    needed = groups.groupBy("lang").agg(F.call_function("div", F.max("terms") * sources, least_cells).alias("buckets"))
    buckets = (needed.agg(F.max("buckets")).first()[0] or 0) + 1
    by_term = shares.withColumn("bucket", F.pmod(F.xxhash64("term"), F.lit(buckets)))
    everywhere = groups.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)).cast("array<long>")))
    distances = by_term.groupBy("lang", "bucket").cogroup(everywhere.groupBy("lang", "bucket")).applyInPandas(
        _distances, _PAIRS_SCHEMA)
    pairs = distances.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))
    typical = shares.filter("p > q").select(
        "lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"), F.lit("term").alias("part"))
    largest_first = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")

    def ranked(rows: DataFrame) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(largest_first)).select(
            "lang", "source", "part", "item", "value", "rank")

    return ranked(pairs).union(ranked(typical).filter(F.col("rank") <= top_terms))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the sources of all documents, language by language."""
    return compare_sources(read_documents(spark, tables_dir))
