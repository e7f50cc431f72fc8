"""Phrases whose words stand together more often than apart, by language.

Mining follows the partition method. The corpus is dealt into a few shards. A
phrase with enough occurrences in all must reach its share of them in at least one
shard, so the phrases that are frequent somewhere are all that need to be
counted everywhere. Pairs of words come first, as longer phrases consist of
frequent pairs. These searches run on 64-bit hashes; the counts that decide are
those of the phrases themselves. Between the steps only bit maps of
a fixed size leave the executors. They let some rare phrases through, which
costs time and never changes a count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finrec.llm.key_filter import KeyFilter
from finrec.llm.words import mix, text_blocks, whole_texts, window_hashes, word_hashes
from finrec.sources.storage import ensure_checkpoint_dir

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Small letters, and one line per piece: phrases don't cross these marks.
_PIECES = bytes.maketrans(_CAPITALS + b".,;:!?\x0b\x0c\r", _CAPITALS.lower() + b"\n" * 9)
MOST_WORDS = 4
COUNTED = "lang string, phrase string, size int, n long"


@dataclass
class Words:
    """The words of some texts: a hash of each with its language, and how many follow in its piece, itself included."""

    words: list[bytes]
    langs: np.ndarray
    lang_of: np.ndarray
    hashes: np.ndarray
    left: np.ndarray

    def phrases(self, size: int, pairs: KeyFilter | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of ``size`` words start, and their hashes; only those whose words are all joined by ``pairs``."""
        hashes = self.hashes if size == 1 else window_hashes(self.hashes, size)
        ok = self.left[: len(hashes)] >= size
        if pairs:
            joined = pairs(window_hashes(self.hashes, 2))
            for i in range(size - 1):
                ok &= joined[i : i + len(ok)]
        start = np.flatnonzero(ok)
        return start, hashes[start]

    def counted(self, start: np.ndarray, hashes: np.ndarray, size: int) -> pa.RecordBatch:
        """The phrases as text, with their number of occurrences."""
        _, first, n = np.unique(hashes, return_index=True, return_counts=True)
        at = start[first]
        words = self.words
        phrases = [b" ".join(words[i : i + size]).decode() for i in at.tolist()]
        return pa.RecordBatch.from_pydict(
            {"lang": self.langs[self.lang_of[at]].tolist(), "phrase": phrases, "size": np.full(len(at), size, np.int32), "n": n},
            pa.schema({"lang": pa.string(), "phrase": pa.string(), "size": pa.int32(), "n": pa.int64()}),
        )


def _words(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for rows, texts in text_blocks(batches, 2_000_000):
        cut = [text.translate(_PIECES).split(b"\n") for text in texts]
        pieces = [piece for text in cut for piece in text]
        hashes, first = word_hashes(pieces)
        langs, lang_of = np.unique(np.array(rows.column("lang").to_pylist(), object), return_inverse=True)
        sizes = np.diff(first)
        lang_of = np.repeat(np.repeat(lang_of, [len(text) for text in cut]), sizes)
        seeds = np.array([xxhash.xxh3_64_intdigest(lang) for lang in langs], np.uint64)
        left = np.repeat(first[1:], sizes) - np.arange(len(hashes))
        yield rows, Words(b" ".join(pieces).split(), langs, lang_of, mix(hashes ^ seeds[lang_of]), left)


def _only(words: Words, known: KeyFilter) -> Words:
    """End the pieces at words that ``known`` does not pass."""
    ok = known(words.hashes)
    n = len(ok)
    bad = np.flatnonzero(~ok)
    following = np.append(bad, n)[np.searchsorted(bad, np.arange(n))]
    words.left = np.minimum(words.left, following - np.arange(n))
    return words


def frequent_phrases(docs: DataFrame, support: int = 30, shards: int = 5, filter_bits: int = 26) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases of up to four words with at least ``support`` occurrences.

    Returns (``lang``, ``phrase``, ``size``, ``n``) and the number of all words
    by ``lang``. Letters A-Z count as small ones. A null language is ``und``; null
    and empty texts have no words. More ``shards`` bring a lower support in each
    and more phrases to count again. The tasks get two bit maps of
    ``2 ** filter_bits`` bits; a larger one saves work on corpora with many
    frequent phrases.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang")
    texts = whole_texts(docs, lang, (F.spark_partition_id() % shards).alias("shard")).where("text is not null")

    def single(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _words(batches):
            yield words.counted(*words.phrases(1), 1)
            n = np.bincount(words.lang_of, minlength=len(words.langs))
            yield pa.RecordBatch.from_pydict(
                {"lang": words.langs.tolist(), "phrase": pa.nulls(len(n), pa.string()), "size": np.zeros(len(n), np.int32), "n": n}
            )

    counts = texts.mapInArrow(single, COUNTED).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    kept = counts.where(f"n >= {int(support)} or size = 0").checkpoint()
    frequent = kept.where(f"size = 1 and n >= {int(support)}")

    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _words(batches):
            yield pa.RecordBatch.from_pydict({"key": words.hashes.view(np.int64)})

    known = KeyFilter(frequent.select("lang", F.col("phrase").alias("text")).mapInArrow(keys, "key long"), filter_bits)

    def likely(sizes: range, pairs: KeyFilter | None = None) -> KeyFilter:
        """Phrases that have their share of ``support`` in a shard; of those with likely ``pairs`` only, if given."""

        def mined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, words in _words(batches):
                words = _only(words, known)
                found = np.concatenate([words.phrases(size, pairs)[1] for size in sizes])
                key, n = np.unique(found, return_counts=True)
                shard = np.full(len(key), rows.column("shard")[0].as_py(), np.int32)
                yield pa.RecordBatch.from_pydict({"shard": shard, "key": key.view(np.int64), "n": n})

        local = texts.mapInArrow(mined, "shard int, key long, n long").groupBy("shard", "key").agg(F.sum("n").alias("n"))
        return KeyFilter(local.where(f"n >= {-(-int(support) // shards)}").select("key"), filter_bits)

    pairs = likely(range(2, 3))
    longer = likely(range(3, MOST_WORDS + 1), pairs)

    def recounted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _words(batches):
            words = _only(words, known)
            for size in range(2, MOST_WORDS + 1):
                start, hashes = words.phrases(size, pairs)
                wanted = longer(hashes) if size > 2 else slice(None)
                yield words.counted(start[wanted], hashes[wanted], size)

    phrases = texts.mapInArrow(recounted, COUNTED).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
    all_frequent = frequent.unionByName(phrases.where(f"n >= {int(support)}")).checkpoint()
    return all_frequent, kept.where("size = 0").select("lang", "n")


def scored_phrases(frequent: DataFrame) -> DataFrame:
    """Score phrases of two words and more by their weakest cut.

    For every cut, ``l`` and ``r`` are the counts of its two sides and the
    score is ``2000000 * a / (l + r)``, rounded down: a million if neither side
    ever stands without the other. Phrases that lie within a longer one with at
    least 80 % of their occurrences are left out.
    """
    phrases = frequent.where("size > 1").withColumnRenamed("n", "a")
    sides = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).withColumn(
        "first", F.expr("substring_index(phrase, ' ', k)")
    ).withColumn("rest", F.expr("substring_index(phrase, ' ', k - size)"))
    cuts = (
        sides.join(frequent.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(frequent.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .withColumn("score", F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)"))
    )
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    within = """flatten(transform(sequence(2, size - 1), m -> transform(sequence(1, size - m + 1),
        i -> array_join(slice(split(phrase, ' '), i, m), ' '))))"""
    longer = phrases.where("size > 2").select("lang", F.expr(f"explode({within})").alias("phrase"), F.col("a").alias("longer"))
    most = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    return (
        scored.join(most, ["lang", "phrase"], "left")
        .where("longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * 80")
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )


def top_phrases(docs: DataFrame, support: int = 30, most: int = 2000, shards: int = 5) -> DataFrame:
    """The ``most`` best phrases of each language, with ``n``, all its words, and their ``rank`` from 1."""
    frequent, totals = frequent_phrases(docs, support, shards)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored_phrases(frequent).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def phrase_mining(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language of the whole ``documents`` table."""
    return top_phrases(spark.read.parquet(f"{base_dir}/documents.parquet"))
