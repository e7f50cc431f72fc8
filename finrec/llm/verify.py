"""Exact verification of candidate groups, in cells of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finrec.llm.minhash import similar_pairs


def in_cells(members: DataFrame, group: Column, size: int) -> DataFrame:
    """Deal the members of every group into cells in which each two of them meet.

    A group with more than ``size`` members is split into blocks by a hash of
    ``id``, and each two blocks share a cell, so no task holds more than two
    blocks of a group. Needs the columns ``id`` and ``n`` (members of the
    group) and adds ``cell``, ``block`` and ``whole`` (true where members of
    one block are compared, too).
    """
    return (
        members.withColumn("blocks", F.ceil(F.col("n") / size).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("cell", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")))
        .withColumn("whole", F.col("block") == F.col("other"))
        .drop("blocks", "other", "n")
    )


def by_cell(rows: DataFrame, task: Callable, schema: str) -> DataFrame:
    """Run ``task`` over tables that hold whole cells, ordered by ``cell``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_cells(batches):
            yield from task(table).to_batches()

    return rows.repartition("cell").sortWithinPartitions("cell", "id").mapInArrow(run, schema)


def _whole_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        cells = batch.column("cell").to_numpy()
        if not len(cells):
            continue
        last = int(np.searchsorted(cells, cells[-1]))
        if last or (held and held[-1].column("cell")[0].as_py() != cells[0]):
            table = pa.Table.from_batches([*held, batch.slice(0, last)])
            if len(table):
                yield table
            held = []
        held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held)


def components_of(links: np.ndarray) -> np.ndarray:
    """The first position in each position's connected component of a square matrix."""
    label = np.arange(len(links))
    while True:
        least = np.minimum(label, np.where(links, label[None, :], len(links)).min(axis=1))
        if np.array_equal(least, label):
            return label
        label = least


def verified_links(
    groups: DataFrame,
    texts: DataFrame,
    to_sets: Callable[[list[bytes]], list[np.ndarray]],
    threshold: float,
    size: int = 256,
) -> DataFrame:
    """Compare every two texts of each candidate group exactly.

    ``groups`` has (``node``, ``root``), ``texts`` has (``id``, ``text``).
    Returns one row per text and cell with partners in it: ``a`` the text,
    ``b`` the first text of its connected part of the cell and ``n`` its number
    of partners there. Links are counted where they are found; no pair of a
    large group becomes a row.
    """
    sizes = groups.groupBy("root").agg(F.count("*").alias("n"))
    members = groups.join(sizes, "root").withColumnRenamed("node", "id")
    rows = in_cells(members, F.col("root"), size).drop("root").join(texts, "id")

    def compare(table: pa.Table) -> pa.Table:
        cells, ids = table["cell"].to_numpy(), table["id"].to_numpy()
        block, whole = table["block"].to_numpy(), table["whole"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
        found = []
        for a, b in zip(starts, [*starts[1:], len(cells)], strict=True):
            sets = to_sets([t or b"" for t in table["text"][a:b].cast(pa.binary()).to_pylist()])
            links = similar_pairs(sets, threshold)
            links &= whole[a:b, None] | (block[a:b, None] != block[None, a:b])
            np.fill_diagonal(links, False)
            linked = np.flatnonzero(links.any(axis=1))
            found.append((ids[a:b][linked], ids[a:b][components_of(links)[linked]], links.sum(axis=1)[linked]))
        a, b, n = (np.concatenate(x).astype(np.int64) for x in zip(*found, strict=True))
        return pa.table({"a": a, "b": b, "n": n})

    return by_cell(rows, compare, "a long, b long, n long")
