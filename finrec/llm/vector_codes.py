"""Short codes for vectors: a codebook entry for each of a few parts of a vector.

Components are scaled to integers, so distances, ties and codebooks are exact
and do not depend on how Spark deals out the rows. Distances come from matrix
products in floating point: integers are broken into limbs so small that every
sum stays below 2**53, and the products are put together again as 64-bit integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finrec.sources.storage import ensure_checkpoint_dir

#: Scaled components count as this at most, so that the distance of two vectors fits 64 bits.
LARGEST = 1 << 27


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    limbs = []
    while values.size and (values.max() >= 1 << bits or values.min() < -(1 << bits)):
        limbs.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*limbs, values.astype(np.float64)]


def exact_dots(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The dot product of each row of ``a`` with each row of ``b``, both of ``int64``.

    Exact if the result fits 64 bits.
    """
    bits = (52 - a.shape[1].bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(_limbs(b, bits)):
            total += (x @ y.T).astype(np.int64) << np.int64(bits * (i + j))
    return total


def nearest_entries(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest row of ``book`` for each point (the first of equals), and its squared distance."""
    distance = (points * points).sum(axis=1)[:, None] - 2 * exact_dots(points, book) + (book * book).sum(axis=1)[None, :]
    index = distance.argmin(axis=1)
    return index, distance[np.arange(len(points)), index]


def _scaled(vectors: pa.Array, parts: int, scale: int) -> np.ndarray:
    """The vectors as integers, by row, part and position within the part."""
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return np.clip(flat, -LARGEST, LARGEST).astype(np.int64).reshape(len(vectors), parts, -1)


def _blocks(batches: Iterable[pa.RecordBatch], size: int = 4096) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), size):
            yield batch.slice(start, size)


def _moved(vectors: DataFrame, books: np.ndarray, scale: int) -> np.ndarray:
    """The codebooks after each entry has moved to the mean of the parts nearest to it."""
    parts, entries, width = books.shape

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in _blocks(batches):
            points = _scaled(batch.column("embedding"), parts, scale)
            for part in range(parts):
                index, _ = nearest_entries(points[:, part], books[part])
                np.add.at(sums[part, :, :width], index, points[:, part])
                sums[part, :, width] += np.bincount(index, minlength=entries)
        cell = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"cell": cell.astype(np.int32), "total": sums.ravel()[cell]})

    rows = vectors.select("embedding").mapInArrow(summed, "cell int, total long")
    found = rows.groupBy("cell").agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total")).collect()
    sums = np.zeros(parts * entries * (width + 1), object)
    for row in found:
        sums[row["cell"]] = int(row["total"])
    sums = sums.reshape(parts, entries, width + 1)
    used = sums[:, :, width] > 0
    moved = books.copy()
    moved[used] = (sums[used][:, :width] // sums[used][:, width:]).astype(np.int64)
    return moved


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> np.ndarray:
    """Fit one codebook per part, by part, entry and position within the part.

    ``vectors`` are those of ``usable_vectors``. The first ``entries`` by
    ``vec_id`` are the start; each round moves every entry to the mean (rounded
    down) of the parts that are nearest to it. Unused entries stay. All vectors take
    part in every round; only sums by entry leave the tasks.
    """
    first = vectors.orderBy("vec_id", "embedding").limit(entries).select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(first):
        return np.zeros((parts, 0, 0), np.int64)
    if len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components can't be cut into {parts} equal parts")
    books = np.ascontiguousarray(_scaled(first, parts, scale).transpose(1, 0, 2))
    for _ in range(rounds):
        books = _moved(vectors, books, scale)
    return books


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id``, ``embedding`` and ``label`` of the rows whose vector has finite components only.

    Rows without a ``vec_id`` go as well, as do vectors that differ in length
    from that of the smallest ``vec_id``; other columns are ignored.
    """
    finite = "vec_id is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
    rows = table.select("vec_id", "embedding", "label").where(finite)
    first = rows.orderBy("vec_id", "embedding").select(F.size("embedding")).first()
    return rows.where(F.size("embedding") == (first[0] if first else 0))


def code_vectors(vectors: DataFrame, books: np.ndarray, scale: int = 1024) -> DataFrame:
    """Give each vector its ``code`` and ``error``, keeping ``vec_id`` and ``label``.

    ``code`` has two hexadecimal digits per part, the nearest entry's index;
    ``error`` is the squared distance between the scaled vector and its entries.
    """

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _blocks(batches):
            points = _scaled(batch.column("embedding"), len(books), scale)
            found = [nearest_entries(points[:, part], book) for part, book in enumerate(books)]
            digits = np.stack([index for index, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            width = 2 * len(books)
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch.column("vec_id").cast(pa.int64()),
                    "label": batch.column("label").cast(pa.int64()),
                    "code": [digits[i : i + width] for i in range(0, len(digits), width)],
                    "error": np.sum([distance for _, distance in found], axis=0),
                }
            )

    return vectors.mapInArrow(coded, "vec_id long, label long, code string, error long")


def vector_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code the whole ``embeddings`` table and sum the errors by label.

    Every row also has a digest of the codebooks, which tells codes of different fits apart.
    """
    ensure_checkpoint_dir(spark)
    vectors = usable_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet"))
    books = fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = code_vectors(vectors, books).checkpoint()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
