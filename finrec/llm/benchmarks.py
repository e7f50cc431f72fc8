"""Detection of benchmark items inside documents, also with small edits.

A text that holds an item with at most ``k`` edits holds at least one of any
``k + 1`` pieces of the item unchanged. An automaton finds all pieces of all
items in one pass over a text; each hit is verified with Myers' bit-parallel
edit distance on the words around it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from finrec.llm.words import text_blocks, whole_texts

MATCHES = "doc_id long, item_id long, distance int"


def least_distance(item: str, text: str) -> int:
    """The fewest edits that turn some part of ``text`` into ``item``."""
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = full, 0, len(item)
    best = distance
    for c in text:
        equal = places.get(c, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        rise, fall = down | (full & ~(horizontal | up)), up & horizontal
        distance += bool(rise & top) - bool(fall & top)
        best = min(best, distance)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (full & ~(vertical | rise)), rise & vertical
    return best


def plain(text: str) -> str:
    """Lower case with single spaces: differences that do not hide a leak."""
    return " ".join(text.lower().split())


@lru_cache(maxsize=2)
def _piece_automaton(items: tuple[str, ...], edits: float) -> ahocorasick.Automaton:
    places: dict[str, list[tuple[int, int]]] = {}
    for i, item in enumerate(items):
        count = int(len(item) * edits) + 1
        cuts = [len(item) * j // count for j in range(count + 1)]
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            places.setdefault(item[a:b], []).append((i, b))
    automaton = ahocorasick.Automaton()
    for piece, found in places.items():
        automaton.add_word(piece, found)
    automaton.make_automaton()
    return automaton


def _stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no word of ``text`` goes on across the borders of the part."""
    return not (text[max(0, start - 1) : start + 1].isalnum() and start > 0) and not (text[end - 1 : end + 1].isalnum() and end < len(text))


def items_in(text: str, items: tuple[str, ...], edits: float) -> dict[int, int]:
    """The items that ``text`` holds within their edit budgets, with their distances.

    Items too short for a single edit must be there unchanged, as whole words.
    """
    found: dict[int, int] = {}
    tried: dict[int, list[int]] = {}
    for end, pieces in _piece_automaton(items, edits).iter(text):
        for i, offset in pieces:
            item, start = items[i], end + 1 - offset
            budget = int(len(item) * edits)
            if budget == 0:
                if _stands_alone(text, start, start + len(item)):
                    found[i] = 0
                continue
            if found.get(i) == 0 or any(abs(start - s) <= budget for s in tried.get(i, ())):
                continue
            tried.setdefault(i, []).append(start)
            around = text[max(0, start - 2 * budget) : start + len(item) + 2 * budget]
            distance = least_distance(item, around)
            if distance <= budget:
                found[i] = min(distance, found.get(i, distance))
    return found


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[tuple[list[int], tuple[str, ...]]]:
    ids, items, size = [], [], 0
    for row in benchmark.select("item_id", "text").where("item_id is not null and text is not null").toLocalIterator():
        item = plain(row["text"])
        if item:
            ids.append(row["item_id"])
            items.append(item)
            size += len(item)
        if size >= block_chars:
            yield ids, tuple(items)
            ids, items, size = [], [], 0
    yield ids, tuple(items)


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, edits: float = 0.05, block_chars: int = 8_000_000
) -> DataFrame:
    """Find the documents that hold an item of ``benchmark``.

    An item may differ in up to ``edits`` times its length in characters, after
    lower-casing and joining white space. Returns one row per pair found:
    ``doc_id``, ``item_id`` and ``distance``. Items that are too short for an
    edit (under 20 characters by default) count as whole words only. Null and
    blank items, null and empty texts, and rows without an id are passed over;
    other columns are ignored. Items go out to the tasks in blocks of ``block_chars``, with a
    pass over the documents for each, so a large benchmark needs no more memory.
    """
    docs = whole_texts(docs)
    found = None
    for ids, items in _blocks(benchmark, block_chars):

        def search(batches: Iterable[pa.RecordBatch], ids=ids, items=items) -> Iterator[pa.RecordBatch]:
            for rows, texts in text_blocks(batches):
                out = [
                    {"doc_id": doc_id, "item_id": ids[i], "distance": distance}
                    for doc_id, text in zip(rows.column("doc_id").to_pylist(), texts, strict=True)
                    for i, distance in items_in(plain(text.decode()), items, edits).items()
                ]
                if out:
                    yield pa.RecordBatch.from_pylist(
                        out, pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("distance", pa.int32())])
                    )

        part = docs.mapInArrow(search, MATCHES) if items else docs.sparkSession.createDataFrame([], MATCHES)
        found = part if found is None else found.unionByName(part)
    return found


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the ``benchmark`` table."""
    leaks = benchmark_matches(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every item of ``benchmark`` found in the whole ``documents`` table."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return benchmark_matches(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
