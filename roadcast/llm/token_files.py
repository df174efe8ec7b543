"""Files of token ids in blocks of patched frame-of-reference integers.

A file holds consecutive documents in ascending ``doc_id`` order.  Its ids are cut into
blocks of ``BLOCK_IDS``.  A block subtracts its minimum and packs the low bits of every
value at the width that fits a chosen share of them; the high bits of the others follow
in a list of exceptions.  Layout, all integers little-endian:

    magic "PFORIDS1"
    blocks:   minimum u32, count u32, width u8, exceptions u32,
              packed low bits, positions u32 each, high bits u32 each
    footer:   block starts u64 each, document ids i64 each, document lengths u64 each
    trailer:  number of blocks u64, number of documents u64, footer start u64, magic
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.llm.storage import create, new_name, open_file
from roadcast.llm.word_encoder import library_encoder, text_groups
from roadcast.session import fresh_dir, materialize

MAGIC = b"PFORIDS1"
BLOCK_IDS = 16_384
#: Share of a block's values that its packed width holds; the rest are exceptions.
PACKED_SHARE = 0.95
HEAD = struct.Struct("<IIBI")
TRAILER = struct.Struct("<QQQ8s")


def _lane(width: int) -> int:
    """Bytes of the smallest integer that holds ``width`` bits; narrow ones have fewer bits to go through."""
    return 1 if width <= 8 else 2 if width <= 16 else 4


def pack_block(ids: np.ndarray) -> bytes:
    low = int(ids.min())
    values = (ids - low).astype(np.uint32)
    width = int(np.partition(values, k := int(PACKED_SHARE * (len(values) - 1)))[k]).bit_length()
    over = np.flatnonzero(values >> width) if width < 32 else np.empty(0, np.int64)
    lane = _lane(width)
    bits = np.unpackbits(values.astype(f"<u{lane}").view(np.uint8), bitorder="little").reshape(-1, 8 * lane)[:, :width]
    packed = np.packbits(bits, bitorder="little").tobytes()
    patches = over.astype("<u4").tobytes() + (values[over] >> width).astype("<u4").tobytes()
    return HEAD.pack(low, len(values), width, len(over)) + packed + patches


def unpack_block(data) -> np.ndarray:
    low, count, width, n_over = HEAD.unpack_from(data)
    n_packed = (count * width + 7) // 8
    lane = _lane(width)
    bits = np.zeros((count, 8 * lane), np.uint8)
    packed = np.frombuffer(data, np.uint8, n_packed, HEAD.size)
    bits[:, :width] = np.unpackbits(packed, count=count * width, bitorder="little").reshape(count, width)
    values = np.packbits(bits, bitorder="little").view(f"<u{lane}").astype("<u4")
    patches = np.frombuffer(data, "<u4", 2 * n_over, HEAD.size + n_packed)
    values[patches[:n_over]] |= patches[n_over:] << width
    return values + np.uint32(low)


class IdFileWriter:
    """Writes documents' packed ids to one file, block by block."""

    def __init__(self, uri: str):
        self.out, self.at = create(uri), len(MAGIC)
        self.out.write(MAGIC)
        self.rest, self.starts, self.doc_ids, self.lengths = b"", [], [], []

    def add(self, doc_ids: list[int], ids: list[bytes]) -> None:
        self.doc_ids += doc_ids
        self.lengths += [len(i) // 4 for i in ids]
        data = b"".join([self.rest, *ids])
        whole = len(data) - len(data) % (4 * BLOCK_IDS)
        self._write(data[:whole])
        self.rest = data[whole:]

    def _write(self, data: bytes) -> None:
        for begin in range(0, len(data), 4 * BLOCK_IDS):
            block = pack_block(np.frombuffer(data[begin : begin + 4 * BLOCK_IDS], "<u4"))
            self.starts.append(self.at)
            self.out.write(block)
            self.at += len(block)

    def close(self) -> None:
        self._write(self.rest)
        for values, kind in ((self.starts, "<u8"), (self.doc_ids, "<i8"), (self.lengths, "<u8")):
            self.out.write(np.array(values, kind).tobytes())
        self.out.write(TRAILER.pack(len(self.starts), len(self.doc_ids), self.at, MAGIC))
        self.out.close()


class IdFile:
    """Reads a written file; any range of ids needs only the blocks that hold it."""

    def __init__(self, uri: str):
        self.file = open_file(uri)
        size = self.file.size()
        n_blocks, n_docs, footer, magic = TRAILER.unpack(self.file.read_at(TRAILER.size, size - TRAILER.size))
        if magic != MAGIC:
            raise ValueError(f"{uri} is not a file of token ids")
        index = self.file.read_at(size - TRAILER.size - footer, footer)
        self.block_starts = np.append(np.frombuffer(index, "<u8", n_blocks), np.uint64(footer)).astype(np.int64)
        self.doc_ids = np.frombuffer(index, "<i8", n_docs, 8 * n_blocks)
        self.lengths = np.frombuffer(index, "<u8", n_docs, 8 * (n_blocks + n_docs)).astype(np.int64)

    def ids(self, start: int, length: int) -> np.ndarray:
        """``length`` ids from position ``start`` of the file."""
        if not length:
            return np.empty(0, np.uint32)
        first, last = start // BLOCK_IDS, (start + length - 1) // BLOCK_IDS
        data = self.file.read_at(int(self.block_starts[last + 1] - self.block_starts[first]), int(self.block_starts[first]))
        parts = [unpack_block(memoryview(data)[int(s - self.block_starts[first]) :]) for s in self.block_starts[first : last + 1]]
        return np.concatenate(parts)[start - first * BLOCK_IDS :][:length]

    def documents(self, ids_at_once: int = 4_000_000):
        """Groups of documents, in order: ids of documents, their starts and one array of token ids."""
        ends = np.cumsum(self.lengths)
        first = 0
        while first < len(ends):
            begin = int(ends[first] - self.lengths[first])
            last = max(first + 1, int(np.searchsorted(ends, begin + ids_at_once, "right")))
            yield self.doc_ids[first:last], ends[first:last] - self.lengths[first:last], self.ids(begin, int(ends[last - 1]) - begin)
            first = last


MANIFEST = "file string, first_doc long, n_docs long, n_ids long"


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str, files: int | None = None) -> DataFrame:
    """Encode each whole ``text``, append ``end_id`` and write the ids in ``doc_id`` order.

    Returns one row per file (``file``, ``first_doc``, ``n_docs``, ``n_ids`` and
    ``start``, the number of ids in the files before it).  Ranges of ``doc_id`` become
    files, so files in order of ``first_doc`` hold all documents in order.  A null or
    empty text is its end id alone; rows without ``doc_id`` have no place in the order
    and are left out; repeated rows are written as often as they occur; an empty table
    gives no file.
    """

    def write(batches):
        encode, writer, name = library_encoder(tokenizer_path, False), None, None
        end = struct.pack("<I", end_id)
        for batch in batches:
            for doc_ids, texts in text_groups(batch):
                if writer is None:
                    name = new_name(folder, ".ids")
                    writer = IdFileWriter(name)
                writer.add(doc_ids, [ids + end for ids in encode(texts)])
        if writer:
            writer.close()
            row = {"file": name, "first_doc": writer.doc_ids[0], "n_docs": len(writer.doc_ids), "n_ids": sum(writer.lengths)}
            yield pa.RecordBatch.from_pylist([row])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    ranges = rows.repartitionByRange(files, "doc_id") if files else rows.repartitionByRange("doc_id")
    manifest = materialize(ranges.sortWithinPartitions("doc_id").mapInArrow(write, MANIFEST), "token-files")
    earlier = Window.orderBy("first_doc").rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn("start", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``, from the files."""

    def read(batches):
        for batch in batches:
            for row in batch.to_pylist():
                for doc_ids, starts, ids in IdFile(row["file"]).documents():
                    data = memoryview(ids.astype("<u4").tobytes())
                    cuts = np.append(starts - starts[0], len(ids)) * 4
                    checks = [zlib.crc32(data[a:b]) for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(doc_ids), pa.array(starts + row["start"]), pa.array(np.diff(cuts) // 4), pa.array(checks, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    files = max(1, manifest.count())
    return manifest.repartition(files).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_folder(spark) -> str:
    """A new folder for token files below the session's shared folder."""
    return fresh_dir(spark, "token-ids")
