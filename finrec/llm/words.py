"""Hashes of words and of windows of words, computed on whole blocks of texts.

Words are what lies between ASCII white space. All functions work on NumPy
arrays inside Spark tasks; a block of a few megabytes of text at a time keeps
their memory bounded however long the input partition is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_BLANK = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that their order and top bits look random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _ODD, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def whole_texts(docs: DataFrame, *columns: Column) -> DataFrame:
    """``doc_id``, ``text`` and further ``columns`` of the rows that have a ``doc_id``.

    Spark passes texts to Python in batches of up to 64 MB, of which a worker and
    its executor each hold several. This lowers the session's setting to 4 MB,
    unless it has been changed already; results do not depend on it.
    """
    conf = docs.sparkSession.conf
    if conf.get(BATCH_SETTING) in (None, "67108864b", "64MB"):
        conf.set(BATCH_SETTING, "4m")
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text", *columns).where("doc_id is not null")


def text_blocks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1_000_000
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into row ranges with at most ``max_bytes`` of ``text`` each.

    A longer text makes a block of its own. Yields the rows and their texts as
    UTF-8; a null text is empty.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()
        start = total = 0
        for i, size in enumerate([*sizes, max_bytes + 1]):
            if i > start and total + size > max_bytes:
                rows = batch.slice(start, i - start)
                yield rows, [t or b"" for t in rows.column("text").cast(pa.binary()).to_pylist()]
                start, total = i, 0
            total += size


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where each text's words start.

    The words of text ``i`` are ``hashes[first[i]:first[i + 1]]``. Every word's
    hash is a difference of prefix sums of a polynomial over the bytes.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    blank = _BLANK[data]
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    ends = np.flatnonzero(~blank[:-1] & blank[1:]) + 1
    up, down = _powers(1 << len(data).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    at = 1 + np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)])
    return hashes, np.searchsorted(starts, at)


def window_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` consecutive entries, by the position of the first one."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, np.uint64)
    for i in range(n):
        total = total * np.uint64(_ODD) + hashes[i : i + count]
    return mix(total)


def shingle_sets(texts: list[bytes], n: int) -> list[np.ndarray]:
    """The distinct ``n``-word shingles of each text, as sorted hashes.

    A text with fewer words, but at least one, is a single shingle.
    """
    hashes, first = word_hashes(texts)
    windows = window_hashes(hashes, n)
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        own = windows[a : b - n + 1] if b - a >= n else window_hashes(hashes[a:b], max(1, b - a))
        sets.append(np.unique(own))
    return sets
