"""Token ids in binary files of patched frame-of-reference blocks.

A file holds blocks of :data:`BLOCK` ids. A block stores its smallest id once and
the differences from it, packed at a bit width that most of them fit; the few that
don't are kept as exceptions (position and difference). The footer has the start of
each block, so any range of ids is read without the rest, and each document's id and
end. Layout, little-endian: ``FOR1``; blocks (smallest u32, width u8, exceptions u16,
packed differences, exception positions u16, exception differences u32); footer
(block starts u64, document ids i64, document id known u8, document ends u64); number
of blocks, documents and ids (u64 each).
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import Stored, parts_for, table
from .tokens import encoded_slices, tokenizer_path

BLOCK = 1024
MAGIC = b"FOR1"
#: Share of a block's ids that must fit its width; the rest are exceptions.
FITTING = 0.97


def pack_blocks(ids: np.ndarray) -> list[bytes]:
    """The blocks of ``ids`` as bytes; only the last may hold fewer than :data:`BLOCK` ids."""
    full = len(ids) // BLOCK * BLOCK
    out = _pack(ids[:full].reshape(-1, BLOCK)) if full else []
    return out + (_pack(ids[full:].reshape(1, -1)) if full < len(ids) else [])


def _pack(rows: np.ndarray) -> list[bytes]:
    low = rows.min(1)
    rest = rows - low[:, None]
    fit = np.sort(rest, 1)[:, int(np.ceil(FITTING * rows.shape[1])) - 1]
    widths = np.ceil(np.log2(fit.astype(np.float64) + 1)).astype(np.int64)
    out: list[bytes] = [b""] * len(rows)
    for width in np.unique(widths):
        own = np.flatnonzero(widths == width)
        part = rest[own]
        over = part >= (1 << int(width))
        bits = (np.where(over, 0, part)[:, :, None] >> np.arange(width, dtype=np.uint32)) & 1
        packed = np.packbits(bits.astype(np.uint8).reshape(len(own), -1), axis=1, bitorder="little")
        for k, i in enumerate(own):
            at = np.flatnonzero(over[k])
            out[i] = (np.uint32(low[i]).tobytes() + bytes([width]) + np.uint16(len(at)).tobytes() + packed[k].tobytes()
                      + at.astype("<u2").tobytes() + part[k][at].astype("<u4").tobytes())
    return out


def unpack_block(data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids of one block."""
    low, width, exceptions = np.frombuffer(data, "<u4", 1)[0], data[4], int(np.frombuffer(data, "<u2", 1, 5)[0])
    size = (n * width + 7) // 8
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, 7), count=n * width, bitorder="little").reshape(n, width)
    padded = np.zeros((n, 32), np.uint8)
    padded[:, :width] = bits
    rest = np.packbits(padded, axis=1, bitorder="little").view("<u4")[:, 0]
    rest[np.frombuffer(data, "<u2", exceptions, 7 + size)] = np.frombuffer(data, "<u4", exceptions, 7 + size + 2 * exceptions)
    return rest + low


class TokenFileWriter:
    """Writes one file; ``add`` takes whole documents in their order."""

    def __init__(self, out):
        self.out, self.at, self.starts, self.held = out, len(MAGIC), [], np.zeros(0, np.uint32)
        self.docs: list[np.ndarray] = []
        self.known: list[np.ndarray] = []
        self.lengths: list[np.ndarray] = []
        out.write(MAGIC)

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self.docs.append(doc_ids.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8"))
        self.known.append(doc_ids.is_valid().to_numpy(zero_copy_only=False).astype(np.uint8))
        self.lengths.append(lengths)
        self.held = np.append(self.held, ids)
        full = len(self.held) // BLOCK * BLOCK
        self._write(self.held[:full])
        self.held = self.held[full:]

    def _write(self, ids: np.ndarray) -> None:
        for block in pack_blocks(ids):
            self.starts.append(self.at)
            self.out.write(block)
            self.at += len(block)

    def close(self) -> int:
        """Ends the file and returns its number of ids."""
        self._write(self.held)
        ends = np.cumsum(np.concatenate([*self.lengths, np.zeros(0, np.int64)])).astype("<u8")
        total = int(ends[-1]) if len(ends) else 0
        for part in (np.array(self.starts, "<u8"), *self.docs, *self.known, ends, np.array([len(self.starts), len(ends), total], "<u8")):
            self.out.write(part.tobytes())
        self.out.close()
        return total


class TokenFile:
    """A file's footer, and any range of its ids. ``source`` is an open random-access file."""

    def __init__(self, source):
        self.source, size = source, source.size()
        blocks, docs, self.n_ids = (int(x) for x in np.frombuffer(self._read(size - 24, 24), "<u8"))
        footer = self._read(end := size - 24 - 8 * blocks - 17 * docs, 8 * blocks + 17 * docs)
        self.starts = np.append(np.frombuffer(footer, "<u8", blocks), np.uint64(end)).astype(np.int64)
        self.doc_ids = pa.array(np.frombuffer(footer, "<i8", docs, 8 * blocks), mask=np.frombuffer(footer, np.uint8, docs, 8 * blocks + 8 * docs) == 0)
        self.ends = np.frombuffer(footer, "<u8", docs, 8 * blocks + 9 * docs).astype(np.int64)

    def _read(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` (exclusive)."""
        if start >= stop:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, (stop - 1) // BLOCK
        data, base = self._read(self.starts[first], self.starts[last + 1] - self.starts[first]), self.starts[first]
        found = np.concatenate([unpack_block(data[self.starts[b] - base:self.starts[b + 1] - base], min(BLOCK, self.n_ids - b * BLOCK)) for b in range(first, last + 1)])
        return found[start - first * BLOCK:stop - first * BLOCK]


def _opened(path: str):
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, run: Stored, part_bytes: int = 32_000_000) -> DataFrame:
    """Writes the ids of ``docs`` (doc_id, text) below ``folder`` in ascending doc_id order, nulls first.

    Each text is encoded whole and followed by ``end_id``; a null text is empty. Returns
    one row per file: ``part`` (the files' order), ``path``, ``n_ids`` and ``start`` (ids in
    the files before it). A repeated task writes another file, and only files in the result
    count. Documents are sorted by range, so no task holds more than about ``part_bytes`` of
    text and one document; an empty table gives no file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, writer, path = TaskContext.get().partitionId(), None, f"{folder}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:8]}.ids"
        for batch in batches:
            for first, ids, lengths in encoded_slices(batch.column("text"), tokenizer, end_id):
                if writer is None:
                    fs, at = _opened(path)
                    fs.create_dir(at.rpartition("/")[0], recursive=True)
                    writer = TokenFileWriter(fs.open_output_stream(at))
                writer.add(batch.column("doc_id").slice(first, len(lengths)), ids, lengths)
        if writer is not None:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "path": [path], "n_ids": [writer.close()]})

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = docs.repartitionByRange(parts_for(docs, "text", part_bytes), "doc_id").sortWithinPartitions("doc_id", "text")
    files = run.keep(ordered.mapInArrow(write, "part int, path string, n_ids long"))
    # one row per file: the running total is over a short list
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    return files.withColumn("start", F.coalesce(before, F.lit(0)))


def read_documents(files: DataFrame, most: int = 1_000_000) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                fs, at = _opened(row["path"])
                with fs.open_input_file(at) as source:
                    file = TokenFile(source)
                    begins, first = np.append(0, file.ends[:-1]), 0
                    while first < len(file.ends):  # whole documents of about ``most`` ids at a time
                        last = max(first + 1, int(np.searchsorted(file.ends, begins[first] + most, "right")))
                        ids = file.ids(begins[first], file.ends[last - 1]).astype("<u4")
                        crcs = [zlib.crc32(ids[a - begins[first]:b - begins[first]]) for a, b in zip(begins[first:last], file.ends[first:last])]
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": file.doc_ids.slice(first, last - first), "start": pa.array(begins[first:last] + row["start"]),
                            "n_tokens": pa.array(file.ends[first:last] - begins[first:last]), "ids_crc32": pa.array(crcs, pa.int64())})
                        first = last
    n = max(1, files.count())
    return files.repartition(n, "part").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place and checksum, read back from the token files written of all documents."""
    run = Stored(spark, "token-files")
    files = write_token_files(table(spark, tables, "documents"), f"{run.root}/ids", tokenizer_path("byte_bpe_50k.json"), 2, run)
    return read_documents(files)
