"""Files of token ids in which single documents can be read.

A file follows the seekable Zstandard layout. Every document is a frame of its
own. Two skippable frames close the file: the document ids, and the seek table
with each frame's compressed size, size and XXH64 checksum. Plain Zstandard
readers can decompress the file as a whole.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finrec.llm.tokens import tokenizer_file, word_tokenizer
from finrec.llm.words import text_blocks, whole_texts
from finrec.sources.storage import ensure_checkpoint_dir, shared_root

_IDS_MAGIC, _TABLE_MAGIC, _SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
MANIFEST = "file string, first_doc long, n_docs long, n_tokens long"


class TokenFileWriter:
    """Writes documents, one frame each; ``close`` adds the document ids and the seek table."""

    def __init__(self, out, wide: bool):
        self.out, self.kind = out, "<u4" if wide else "<u2"
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.doc_ids: list[int] = []
        self.entries: list[tuple[int, int, int]] = []
        self.n_tokens = 0

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        data = ids.astype(self.kind).tobytes()
        frame = self.compressor.compress(data)
        self.out.write(frame)
        self.doc_ids.append(doc_id)
        self.entries.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))
        self.n_tokens += len(ids)

    def close(self) -> None:
        doc_ids = np.array(self.doc_ids, "<i8").tobytes() + bytes([int(self.kind[-1])])
        table = np.array(self.entries, _ENTRY).tobytes() + struct.pack("<IBI", len(self.entries), 0x80, _SEEKABLE_MAGIC)
        for magic, data in ((_IDS_MAGIC, doc_ids), (_TABLE_MAGIC, table)):
            self.out.write(struct.pack("<II", magic, len(data)) + data)
        self.out.close()


class TokenFile:
    """Reads the ids of single documents; only their frames are fetched and decompressed."""

    def __init__(self, uri: str):
        system, path = FileSystem.from_uri(uri)
        self.file = system.open_input_file(path)
        count, _, magic = struct.unpack("<IBI", self._at(self.file.size() - 9, 9))
        if magic != _SEEKABLE_MAGIC:
            raise ValueError(f"{uri} has no seek table")
        table = self.file.size() - 9 - count * _ENTRY.itemsize
        self.entries = np.frombuffer(self._at(table, count * _ENTRY.itemsize), _ENTRY)
        width = self._at(table - 9, 1)[0]
        self.kind = f"<u{width}"
        self.doc_ids = np.frombuffer(self._at(table - 9 - 8 * count, 8 * count), "<i8")
        self.start = np.concatenate([[0], np.cumsum(self.entries["packed"], dtype=np.int64)])
        self.sizes = self.entries["size"].astype(np.int64) // width
        self.decompressor = zstandard.ZstdDecompressor()

    def _at(self, start: int, size: int) -> bytes:
        self.file.seek(start)
        return self.file.read(size)

    def read(self, i: int) -> np.ndarray:
        """The ids of the file's document number ``i``; raises if they are damaged."""
        size = int(self.entries["size"][i])
        frame = self._at(int(self.start[i]), int(self.entries["packed"][i]))
        data = self.decompressor.decompress(frame, max_output_size=size)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.entries["checksum"][i]:
            raise ValueError(f"document {self.doc_ids[i]} is damaged")
        return np.frombuffer(data, self.kind).astype(np.uint32)


def write_token_files(docs: DataFrame, folder: str, definition: str, end_id: int = 2, remembered_words: int = 1_500_000) -> DataFrame:
    """Tokenise all texts and write them to files in ``folder``, in ascending ``doc_id`` order.

    ``folder`` is a path or an address that all executors reach. Returns a row
    per file: ``file``, ``first_doc``, ``n_docs`` and ``n_tokens``. Each task
    attempt has a file name of its own and only listed files belong to the
    result, so a task that is run again does no harm. ``end_id`` follows each
    document; a null or empty text is that id alone. Rows without a ``doc_id``
    are left out, other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for rows, texts in text_blocks(batches, 4_000_000):
            tokenizer = word_tokenizer(definition, remembered_words)
            if writer is None:
                system, path = FileSystem.from_uri(folder)
                system.create_dir(path, recursive=True)
                name = f"{uuid.uuid4().hex}.zst"
                out = system.open_output_stream(f"{path}/{name}", compression=None, buffer_size=1 << 20)
                writer = TokenFileWriter(out, tokenizer.tokenizer.get_vocab_size() > 1 << 16)
            encoded = tokenizer.encode([t.decode() for t in texts], end_id)
            for doc_id, ids in zip(rows.column("doc_id").to_pylist(), encoded, strict=True):
                writer.add(doc_id, ids)
        if writer is not None:
            writer.close()
            row = {"file": f"{folder}/{name}", "first_doc": writer.doc_ids[0], "n_docs": len(writer.doc_ids), "n_tokens": writer.n_tokens}
            yield pa.RecordBatch.from_pylist([row])

    ordered = whole_texts(docs)
    return ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(write, MANIFEST).checkpoint()


def read_token_files(files: DataFrame) -> DataFrame:
    """Every document in the listed files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    earlier = Window.orderBy("first_doc", "file").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("start"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            file = TokenFile(row["file"])
            start = row["start"] + np.cumsum(file.sizes) - file.sizes
            for a in range(0, len(start), 500):
                part = range(a, min(a + 500, len(start)))
                ids = pa.array([file.read(i).tobytes() for i in part], pa.binary())
                yield pa.RecordBatch.from_pydict({"doc_id": file.doc_ids[a : part.stop].astype(np.int64), "start": start[a : part.stop], "ids": ids})

    # With a number of its own, the short list of files is not joined into one task.
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(tasks, "file").mapInArrow(read, "doc_id long, start long, ids binary")


def token_output(spark: SparkSession, base_dir: str, tokenizer: str = "word_bpe_49k.json") -> DataFrame:
    """Write the ids of the whole ``documents`` table and describe what the files hold."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    folder = f"{shared_root(spark)}/token-files/{uuid.uuid4().hex}"
    written = read_token_files(write_token_files(docs, folder, tokenizer_file(tokenizer)))
    return written.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
