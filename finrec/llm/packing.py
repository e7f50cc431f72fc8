"""Packing of tokenised documents into training sequences of one length.

Best fit is planned on the histogram of piece lengths: whole ranges of equally
long pieces take whole ranges of equally filled sequences. The plan has at most
a few rows per length, however many documents there are. The documents then
look up their places by their rank within their length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finrec.llm.tokens import tokenizer_file, word_tokenizer
from finrec.llm.words import text_blocks, whole_texts
from finrec.sources.storage import ensure_checkpoint_dir

PLAN = "length int, first_rank long, end_rank long, first_sequence long, in_sequence int, first_offset int"


def _pieces(batches: Iterable[pa.RecordBatch], definition: str, capacity: int, end_id: int, most: int) -> Iterator[pa.RecordBatch]:
    for rows, texts in text_blocks(batches, 2_000_000):
        out: dict[str, list] = {"doc_id": [], "piece": [], "start": [], "length": [], "ids": []}
        encoded = word_tokenizer(definition, most).encode([t.decode() for t in texts], end_id)
        for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoded, strict=True):
            cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            for piece, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                for name, value in zip(out, (doc_id, piece, a, b - a, ids[a:b].astype("<u4").tobytes()), strict=True):
                    out[name].append(value)
        yield pa.RecordBatch.from_pydict(out, pa.schema({"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int32(), "ids": pa.binary()}))


def token_pieces(
    docs: DataFrame, definition: str, capacity: int = 1024, end_id: int = 2, remembered_words: int = 1_000_000
) -> DataFrame:
    """Tokenise every text and cut those with more than ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit). ``end_id``
    follows each document. All pieces of a long document but the first are full.
    A null or empty text is its end id alone; rows without a ``doc_id`` are left
    out; other columns are ignored. Each worker keeps the ids of up to
    ``remembered_words`` words: more memory for less time.
    """
    return (
        whole_texts(docs)
        .mapInArrow(
            lambda b: _pieces(b, definition, capacity, end_id, remembered_words),
            "doc_id long, piece int, start long, length int, ids binary",
        )
    )


def best_fit(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Place pieces, longest first, each where the least room is left over.

    ``histogram`` has the number of pieces by length. Each row of the plan
    (columns as in ``PLAN``) puts the pieces of one length with ranks from
    ``first_rank`` to ``end_rank``, ``in_sequence`` at a time, into the sequences
    from ``first_sequence`` on, starting at ``first_offset``.
    """
    plan, opened = [], 0
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        rank, count = 0, histogram[length]
        while rank < count:
            free = min((f for f, groups in room.items() if f >= length and groups), default=capacity)
            fit = free // length
            if not room[free]:
                sequences = -(-(count - rank) // fit)
                room[free].append((opened, sequences))
                opened += sequences
            first, sequences = room[free].pop()
            used = min(sequences, (count - rank) // fit)
            placed = used * fit
            if not used:
                used, placed = 1, count - rank
            plan.append((length, rank, rank + placed, first, fit, capacity - free))
            room[free - placed // used * length].append((first, used))
            if used < sequences:
                room[free].append((first + used, sequences - used))
            rank += placed
    return plan


def pack_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Give every piece a place in a sequence of at most ``capacity`` ids.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``);
    its other columns are kept. Adds ``sequence_id`` and ``offset``. Pieces of
    one sequence follow each other without gaps. Equal lengths are ranked in
    blocks by a hash, as a third of all pieces may be of full length.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    blocks = 4 * int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = pieces.withColumn("_block", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks))).checkpoint()
    counts = pieces.groupBy("length", "_block").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = pieces.sparkSession.createDataFrame(best_fit(histogram, capacity), PLAN)
    earlier = Window.partitionBy("length").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_block").orderBy("doc_id", "piece")
    ranked = pieces.withColumn("_rank", F.row_number().over(within) - 1).join(before, ["length", "_block"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before"))
    place = F.col("_rank") - F.col("first_rank")
    return (
        ranked.join(F.broadcast(plan), "length")
        .where("_rank >= first_rank and _rank < end_rank")
        .select(
            *[c for c in pieces.columns if c != "_block"],
            (F.col("first_sequence") + F.floor(place / F.col("in_sequence"))).alias("sequence_id"),
            (F.col("first_offset") + place % F.col("in_sequence") * F.col("length")).alias("offset"),
        )
    )


def join_sequences(packed: DataFrame) -> DataFrame:
    """The ids of every sequence, from packed pieces that still have their ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    whole = F.unhex(F.array_join(F.transform(parts, lambda p: p["ids"]), ""))
    return packed.groupBy("sequence_id").agg(whole.alias("ids"), F.sum("length").alias("length"))


def packed_documents(
    spark: SparkSession,
    docs: DataFrame,
    base_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    remembered_words: int = 100_000,
) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_file(tokenizer), remembered_words=remembered_words).withColumn("ids_crc32", F.crc32("ids"))
    return pack_pieces(pieces.drop("ids"))


def packing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table into sequences of 1,024 ids."""
    packed = packed_documents(spark, spark.read.parquet(f"{base_dir}/documents.parquet"), base_dir, remembered_words=1_000_000)
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long"), "ids_crc32", "sequence_id", F.col("offset").cast("long"))
