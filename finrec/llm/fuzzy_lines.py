"""Removal of lines that repeat, exactly or nearly, anywhere in the corpus.

Character shingles of every line give a MinHash signature; equal bands of it
propose candidates, the Jaccard similarity of the shingles confirms them, and
distributed union-find joins them into components. One line of each stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finrec.llm.graph import connected_components
from finrec.llm.key_filter import KeyFilter
from finrec.llm.minhash import signatures
from finrec.llm.verify import verified_links
from finrec.llm.words import mix, text_blocks, whole_texts, window_hashes
from finrec.sources.storage import ensure_checkpoint_dir

#: Of the pairs at a similarity of 0.8, 0.08 % share no band. Bands of four values would link many lines that are not alike.
BANDS, ROWS = 18, 5


def char_windows(lines: list[str], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all ``n``-character windows of the lines, and each line's range of them.

    A shorter line is one window.
    """
    gap = "\n" * (n - 1)
    points = np.frombuffer("".join(x for line in lines for x in (line, gap)).encode("utf-32-le"), np.uint32)
    sizes = np.array([len(line) for line in lines], np.int64)
    start = np.cumsum(sizes + n - 1) - sizes - n + 1
    return window_hashes(points.astype(np.uint64), n), start, start + np.maximum(1, sizes - n + 1)


def _visible_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]]:
    """Document, number and 64-bit id of each line with a visible character, and the lines themselves."""
    for rows, texts in text_blocks(batches):
        doc_ids, numbers, lines = [], [], []
        for doc_id, text in zip(rows.column("doc_id").to_pylist(), texts, strict=True):
            for number, line in enumerate(text.decode().split("\n")):
                if line.strip():
                    doc_ids.append(doc_id)
                    numbers.append(number)
                    lines.append(line)
        if lines:
            ids = np.array([xxhash.xxh3_64_intdigest(x) for x in lines], np.uint64)
            yield np.array(doc_ids, np.int64), np.array(numbers, np.int32), ids, lines


def _placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for doc_ids, numbers, ids, _ in _visible_lines(batches):
        yield pa.RecordBatch.from_pydict({"doc_id": doc_ids, "line": numbers, "id": ids.view(np.int64)})


def _banded(batches: Iterable[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for _, _, ids, lines in _visible_lines(batches):
        ids, first = np.unique(ids, return_index=True)
        signed = signatures(*char_windows([lines[i] for i in first], n), BANDS * ROWS).astype(np.uint64).reshape(-1, BANDS, ROWS)
        bands = mix(signed[:, :, 0] + np.arange(BANDS, dtype=np.uint64))
        for i in range(1, ROWS):
            bands = mix(bands ^ signed[:, :, i])
        yield pa.RecordBatch.from_pydict({"id": np.repeat(ids, BANDS).view(np.int64), "band": bands.ravel().view(np.int64)})


def _wanted_texts(batches: Iterable[pa.RecordBatch], wanted: KeyFilter) -> Iterator[pa.RecordBatch]:
    for _, _, ids, lines in _visible_lines(batches):
        ids, first = np.unique(ids, return_index=True)
        found = np.flatnonzero(wanted(ids))
        yield pa.RecordBatch.from_pydict({"id": ids[found].view(np.int64), "text": pa.array([lines[i] for i in first[found]], pa.string())})


def kept_lines(docs: DataFrame, n: int = 5, threshold: float = 0.8, filter_bits: int = 26) -> DataFrame:
    """The lines that stay: (``doc_id``, ``line``), numbered from 0 within the text.

    The first line of each component stays, by ``doc_id`` and position. Lines
    without a visible character take no part. Lines that share a band are compared
    with each other; lines that share several bands meet once if they do so in the
    same company. Only the texts of such lines are shuffled, found with the help of a
    bit map of ``2 ** filter_bits`` bits.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = whole_texts(docs)
    places = (
        docs.mapInArrow(_placed, "doc_id long, line int, id long")
        .groupBy("id")
        .agg(F.min(F.struct("doc_id", "line")).alias("first"))
        .select("id", "first.*")
        .checkpoint()
    )
    company = Window.partitionBy("band")
    candidates = (
        docs.mapInArrow(lambda b: _banded(b, n), "id long, band long")
        .select("id", F.min("id").over(company).alias("least"), F.max("id").over(company).alias("most"), F.bit_xor("id").over(company).alias("all"))
        .where("least <> most")
        .select(F.col("id").alias("node"), F.xxhash64("least", "most", "all").alias("root"))
        .distinct()
        .checkpoint()
    )
    wanted = KeyFilter(candidates.select(F.col("node").alias("key")), filter_bits)
    texts = docs.mapInArrow(lambda b: _wanted_texts(b, wanted), "id long, text string").groupBy("id").agg(F.min("text").alias("text"))
    links = verified_links(candidates, texts, lambda rows: _line_sets(rows, n), threshold)
    groups = connected_components(links.select("a", "b")).withColumnRenamed("node", "id")
    grouped = places.join(groups, "id", "left").groupBy(F.coalesce("root", "id").alias("group"))
    return grouped.agg(F.min(F.struct("doc_id", "line")).alias("first")).select("first.*")


def _line_sets(rows: list[bytes], n: int) -> list[np.ndarray]:
    windows, start, end = char_windows([r.decode() for r in rows], n)
    return [np.unique(windows[a:b]) for a, b in zip(start, end, strict=True)]


def dedup_lines(docs: DataFrame, n: int = 5, threshold: float = 0.8) -> DataFrame:
    """Keep one line of each set of lines whose ``n``-character shingles are alike.

    Returns every row and column of ``docs`` with the repeated lines cut out of
    ``text``, and adds ``n_removed``, their number. Lines are alike at a Jaccard
    similarity of ``threshold``, directly or through other lines. Blank lines
    stay; null and empty texts stay as they are, as do rows without a
    ``doc_id``. A text whose lines all repeat earlier ones becomes empty.
    """
    kept = kept_lines(docs, n, threshold).groupBy("doc_id").agg(F.collect_list("line").alias("kept")).checkpoint()
    visible = whole_texts(docs).mapInArrow(_placed, "doc_id long, line int, id long").groupBy("doc_id").agg(F.count("*").alias("n"))
    changed = visible.join(kept, "doc_id", "left").where("kept is null or size(kept) < n").select(F.xxhash64("doc_id").alias("key"))
    passes = KeyFilter(changed, 26)
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    rows = rows.withColumn("changes", _among(passes)(F.xxhash64("doc_id")) & F.col("doc_id").isNotNull() & F.col("row.text").isNotNull())
    rest = F.pandas_udf(_without_repeats, "text string, n int")("row.text", "kept")
    cut = rows.where("changes").join(kept, "doc_id", "left").select("row", rest.alias("rest"))
    whole = rows.where("not changes").select("row", F.struct(F.col("row.text").alias("text"), F.lit(0).alias("n")).alias("rest"))
    columns = [F.col("rest.text").alias("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "n_removed"]
    return whole.unionByName(cut).select(*columns, F.col("rest.n").alias("n_removed"))


def _among(keys: KeyFilter) -> Callable[[Column], Column]:
    def passes(column: pd.Series) -> pd.Series:
        return pd.Series(keys(column.to_numpy(np.int64).view(np.uint64)))

    return F.pandas_udf(passes, "boolean")


def _without_repeats(text: pd.Series, kept: pd.Series) -> pd.DataFrame:
    texts, removed = [], []
    for whole, numbers in zip(text, kept, strict=True):
        stay = set(() if numbers is None else numbers)
        lines = (whole or "").split("\n")
        rest = [x for i, x in enumerate(lines) if i in stay or not x.strip()]
        texts.append("\n".join(rest))
        removed.append(len(lines) - len(rest))
    return pd.DataFrame({"text": texts, "n": removed})


def without_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut repeated lines and count ``n_chars`` anew; a document left without any of its lines goes."""
    rest = dedup_lines(docs).where("n_removed = 0 or trim(text) <> ''").drop("n_removed")
    return rest.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else rest


def line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole ``documents`` table with each repeated line kept once."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return dedup_lines(docs).select("doc_id", "n_removed", "text")
