"""Removal of passages that an earlier document holds.

A passage is made up of windows of ``n`` words that stand in earlier documents.
The windows of all documents are hashed and dealt out by hash,
so that each is matched against the whole corpus without texts meeting. Windows
found that touch or overlap make up one passage, also where its parts come from
different documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finrec.llm.words import mix, text_blocks, whole_texts, window_hashes, word_hashes

INDEX = "slice int, repeated boolean, docs binary, counts binary, windows binary"
_INDEX_SCHEMA = pa.schema(
    [("slice", pa.int32()), ("repeated", pa.bool_()), ("docs", pa.binary()), ("counts", pa.binary()), ("windows", pa.binary())]
)


def _text_windows(texts: list[bytes], n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows inside single texts, the text of each, and where each text's words start."""
    hashes, first = word_hashes(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    windows = window_hashes(hashes, n)
    inside = owner[: len(windows)] == owner[n - 1 :]
    return windows[inside], owner[: len(windows)][inside], first


def _packed(dealt: np.ndarray, slices: int, docs: np.ndarray, windows: np.ndarray, repeated: bool) -> list[dict]:
    """A row per slice with its windows, in order of their document, and each document's count."""
    order = np.lexsort((docs, dealt))
    dealt, docs, windows = dealt[order], docs[order], windows[order]
    border = np.searchsorted(dealt, np.arange(slices + 1))
    out = []
    for i in np.flatnonzero(np.diff(border)):
        own, part = docs[border[i] : border[i + 1]], windows[border[i] : border[i + 1]]
        start = np.flatnonzero(np.concatenate([[True], own[1:] != own[:-1]]))
        counts = np.diff(np.append(start, len(own))).astype(np.int32)
        row = {"docs": own[start].tobytes(), "counts": counts.tobytes(), "windows": part.tobytes()}
        out.append({"slice": int(i), "repeated": repeated, **row})
    return out


def _unpacked(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    docs, counts, windows = (
        np.frombuffer(b"".join(rows[c].to_pylist()), kind)
        for c, kind in (("docs", np.int64), ("counts", np.int32), ("windows", np.uint64))
    )
    return np.repeat(docs, counts), windows


def _slice_of(values: np.ndarray, slices: int) -> np.ndarray:
    return (values >> np.uint64(32)) * np.uint64(slices) >> np.uint64(32)


def _index_blocks(batches: Iterable[pa.RecordBatch], n: int, slices: int) -> Iterator[pa.RecordBatch]:
    """Index each block of documents, and match its documents with each other.

    A window goes into the index with the block's first document that has it;
    the block's later documents with the same window are settled here, so a
    passage that fills the corpus sends one entry per block.
    """
    for rows, texts in text_blocks(batches, 2_000_000):
        ids = rows.column("doc_id").to_numpy()
        by_id = np.argsort(ids, kind="stable")
        windows, owner, _ = _text_windows([texts[i] for i in by_id], n)
        docs = ids[by_id][owner]
        order = np.argsort(windows, kind="stable")
        new = np.concatenate([[True], windows[order][1:] != windows[order][:-1]]) if len(order) else np.zeros(0, bool)
        source = docs[order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else docs
        first, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
        first[order], later[order] = new, docs[order] > source
        dealt = _slice_of(windows, slices)
        out = [
            row
            for repeated, chosen in ((False, first), (True, later))
            for row in _packed(dealt[chosen], slices, docs[chosen], windows[chosen], repeated)
        ]
        yield pa.RecordBatch.from_pylist(out, _INDEX_SCHEMA)


def _match_slice(table: pa.Table, slices: int) -> pa.Table:
    """The windows of this slice that an earlier document has too, dealt anew by document."""
    settled = table["repeated"].to_numpy()
    docs, windows = _unpacked(table.filter(pa.array(~settled)))
    order = np.argsort(windows)
    docs, windows = docs[order], windows[order]
    if len(docs):
        new = np.concatenate([[True], windows[1:] != windows[:-1]])
        earliest = np.minimum.reduceat(docs, np.flatnonzero(new))[np.cumsum(new) - 1]
        later = docs > earliest
        docs, windows = docs[later], windows[later]
    more_docs, more_windows = _unpacked(table.filter(pa.array(settled)))
    docs, windows = np.concatenate([docs, more_docs]), np.concatenate([windows, more_windows])
    dealt = _slice_of(mix(docs.astype(np.uint64)), slices)
    return pa.Table.from_pylist(_packed(dealt, slices, docs, windows, True), _INDEX_SCHEMA)


def _by_document(table: pa.Table) -> pa.Table:
    docs, windows = _unpacked(table)
    order = np.argsort(docs, kind="stable")
    docs, windows = docs[order], windows[order]
    start = np.flatnonzero(np.concatenate([[True], docs[1:] != docs[:-1]]))
    parts = [windows[a:b].tobytes() for a, b in zip(start, [*start[1:], len(docs)], strict=True)]
    return pa.table({"doc_id": docs[start], "known": pa.array(parts, pa.binary())})


def factors(found: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end, in words, of the passages that the windows found in earlier documents cover.

    Windows that touch or overlap are one passage.
    """
    covered = np.zeros(len(found) + n, np.int64)
    np.add.at(covered, np.flatnonzero(found), 1)
    np.add.at(covered, np.flatnonzero(found) + n, -1)
    inside = np.concatenate([[False], np.cumsum(covered) > 0])
    return np.flatnonzero(~inside[:-1] & inside[1:]), np.flatnonzero(inside[:-1] & ~inside[1:])


def _parsed(batches: Iterable[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches):
        windows, owner, _ = _text_windows(texts, n)
        border = np.searchsorted(owner, np.arange(len(texts) + 1))
        out = {"doc_id": rows.column("doc_id"), "n_words": [], "n_removed": [], "spans": [], "text": []}
        for i, (text, known) in enumerate(zip(texts, rows.column("known").to_pylist(), strict=True)):
            words, spans = text.split(), []
            out["n_words"].append(len(words))
            if known:
                reference = np.frombuffer(known, np.uint64)
                start, end = factors(np.isin(windows[border[i] : border[i + 1]], reference), n)
                spans = [{"start": int(a), "end": int(b)} for a, b in zip(start, end, strict=True)]
                words = [w for a, b in zip([0, *end], [*start, len(words)], strict=True) for w in words[a:b]]
            out["n_removed"].append(out["n_words"][-1] - len(words))
            out["spans"].append(spans)
            out["text"].append(b" ".join(words).decode())
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        yield pa.RecordBatch.from_pydict(out | {"spans": pa.array(out["spans"], spans), "text": pa.array(out["text"], pa.string())})


def dedup_passages(docs: DataFrame, n: int = 13, slices: int | None = None) -> DataFrame:
    """Remove every word inside ``n`` words in a row that a document with a smaller ``doc_id`` has too.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed``,
    ``spans`` (the removed ranges, counted in words, end exclusive) and
    ``text``, the words that stay, joined by single spaces. Null and empty
    texts have no words and give an empty text; rows without a ``doc_id`` are
    left out; other columns are ignored. Repeated passages inside one document
    stay. Windows are compared by 64-bit hashes.

    ``slices`` is the number of parts of the window index, each held by one
    task; by default the number of shuffle partitions.
    """
    spark = docs.sparkSession
    slices = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = whole_texts(docs)
    known = (
        docs.mapInArrow(lambda b: _index_blocks(b, n, slices), INDEX)
        .groupBy("slice")
        .applyInArrow(lambda table: _match_slice(table, slices), INDEX)
        .groupBy("slice")
        .applyInArrow(_by_document, "doc_id long, known binary")
    )
    return docs.join(known, "doc_id", "left").mapInArrow(
        lambda b: _parsed(b, n),
        "doc_id long, n_words long, n_removed long, spans array<struct<start:int,end:int>>, text string",
    )


def passage_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts and the digest of what is left of every text in ``documents``."""
    parsed = dedup_passages(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return parsed.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "spans")
