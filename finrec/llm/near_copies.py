"""Groups of documents that share most of their word n-grams.

A similarity join in four steps. MinHash bands propose pairs. Each pair's
signatures are compared a few values at a time, and the pair is dropped as soon
as the posterior probability that its Jaccard similarity reaches the threshold
falls below a tolerance. What is left is verified on the shingles themselves.
Verified links are joined into groups by distributed union-find.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finrec.llm.graph import connected_components
from finrec.llm.minhash import signatures
from finrec.llm.verify import by_cell, in_cells, verified_links
from finrec.llm.words import shingle_sets, text_blocks, whole_texts
from finrec.sources.storage import ensure_checkpoint_dir

BANDS, ROWS = 20, 5


def least_matches(size: int, step: int, threshold: float, tolerance: float) -> list[int]:
    """For each ``step`` compared values, the matches that a pair needs to stay.

    With ``m`` of ``n`` values equal and a uniform prior, the similarity has
    the posterior Beta(m + 1, n - m + 1), whose upper tail at the threshold is
    a binomial sum.
    """
    needed = []
    for n in range(step, size + 1, step):
        tail, m = (1 - threshold) ** (n + 1), 0
        while tail < tolerance:
            m += 1
            tail += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        needed.append(m)
    return needed


def _signed(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches):
        sets = shingle_sets(texts, words)
        full = [s for s in sets if len(s)]
        end = np.cumsum([len(s) for s in full], dtype=np.int64)
        start = end - [len(s) for s in full]
        signed = iter(signatures(np.concatenate([*full, np.zeros(0, np.uint64)]), start, end, BANDS * ROWS))
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": rows.column("doc_id"),
                "total": pa.array([s.sum(dtype=np.uint64).astype(np.int64) if len(s) else None for s in sets], pa.int64()),
                "parity": pa.array([np.bitwise_xor.reduce(s).astype(np.int64) if len(s) else None for s in sets], pa.int64()),
                "signature": pa.array([next(signed).tobytes() if len(s) else None for s in sets], pa.binary()),
            }
        )


def _likely_links(unique: DataFrame, threshold: float, tolerance: float, step: int = 20, size: int = 1000) -> DataFrame:
    """Edges that connect all pairs which share a band and survive the pruning."""
    needed = least_matches(BANDS * ROWS, step, threshold, tolerance)
    width = 4 * ROWS
    bands = [F.xxhash64(F.lit(i), F.substring("signature", i * width + 1, width)) for i in range(BANDS)]
    buckets = unique.select("id", F.explode(F.array(*bands)).alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = in_cells(buckets.join(shared, "bucket"), F.col("bucket"), size).drop("bucket")

    def prune(table: pa.Table) -> pa.Table:
        cells, ids, block = (table[c].to_numpy() for c in ("cell", "id", "block"))
        whole = table["whole"].to_numpy()
        signed = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint32).reshape(len(ids), -1)
        left, label = np.arange(len(ids)), np.arange(len(ids))
        pairs = []
        for apart in range(1, len(ids)):
            left = left[left + apart < len(ids)]
            left = left[cells[left] == cells[left + apart]]
            if not len(left):
                break
            a = left[whole[left] | (block[left] != block[left + apart])]
            matches = np.zeros(len(a), np.int64)
            for k, least in enumerate(needed):
                part = slice(k * step, (k + 1) * step)
                matches += (signed[a, part] == signed[a + apart, part]).sum(axis=1)
                stay = matches >= least
                a, matches = a[stay], matches[stay]
            pairs.append(np.stack([a, a + apart]))
        a, b = np.concatenate(pairs, axis=1) if pairs else np.zeros((2, 0), np.int64)
        while True:
            before = label.copy()
            np.minimum.at(label, a, label[b])
            np.minimum.at(label, b, label[a])
            label = label[label]
            if np.array_equal(before, label):
                break
        linked = np.flatnonzero(label != np.arange(len(label)))
        return pa.table({"a": ids[linked], "b": ids[label[linked]]})

    return by_cell(members.join(unique, "id"), prune, "a long, b long")


def near_copy_groups(
    docs: DataFrame, words: int = 5, threshold: float = 0.8, tolerance: float = 1e-4
) -> DataFrame:
    """Group documents whose ``words``-word shingles have a Jaccard similarity of ``threshold``.

    Returns one row per document: ``doc_id``; ``group_id``, the smallest
    ``doc_id`` that a chain of links leads to; ``n_copies``, the documents with
    exactly the same shingles, itself included; and ``n_links``, the other
    distinct shingle sets it is similar to. Texts with fewer than ``words``
    words are alike only if all their words are; texts without a word (null,
    empty) are each a group of their own. Rows without a ``doc_id`` are left
    out; other columns are ignored.

    Documents with equal shingles are compared once. A large group of near
    copies is compared in blocks that emit counts and a few links per document,
    so neither its pairs nor its members are gathered in one place.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    signed = (
        whole_texts(docs)
        .mapInArrow(lambda b: _signed(b, words), "doc_id long, total long, parity long, signature binary")
        .checkpoint()
    )
    copies = (
        signed.where("signature is not null")
        .groupBy("total", "parity")
        .agg(F.min("doc_id").alias("id"), F.count("*").alias("n_copies"))
    )
    unique = signed.join(copies.select("id"), F.col("doc_id") == F.col("id"), "left_semi").select(
        F.col("doc_id").alias("id"), "signature"
    )
    candidates = connected_components(_likely_links(unique, threshold, tolerance))
    links = verified_links(
        candidates,
        docs.select(F.col("doc_id").alias("id"), "text"),
        lambda texts: shingle_sets(texts, words),
        threshold,
    ).checkpoint()
    groups = connected_components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n_links"))
    classes = (
        copies.join(counts, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("total", "parity", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "id").alias("group_id"))
    )
    return (
        signed.drop("signature")
        .join(classes, ["total", "parity"], "left")
        .select(
            "doc_id",
            F.coalesce("group_id", "doc_id").alias("group_id"),
            F.coalesce("n_copies", F.lit(1)).cast("long").alias("n_copies"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        )
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` of each group of near copies."""
    groups = near_copy_groups(docs).where("doc_id = group_id").select("doc_id")
    return docs.join(groups, "doc_id", "left_semi")


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-copy groups of the whole ``documents`` table."""
    return near_copy_groups(spark.read.parquet(f"{base_dir}/documents.parquet"))
