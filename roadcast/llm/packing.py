"""Packing tokenised documents into sequences of a fixed length.

Lengths are small integers, so the whole packing follows from how many pieces there are of
each length.  That histogram (one number per length) is packed on its own:

* Pieces longer than a third of a sequence: at most two fit together, so each of the
  longest is matched with the longest that still fits.
* Shorter pieces, longest first, each go to the smallest gap that holds them.

Equal sequences are planned as one entry with a count.  The plan has runs "the pieces of
this length from number i to j go to sequences s, s+1, ... at this offset", and every
piece finds its place from its number among the pieces of its length.
"""

from __future__ import annotations

import struct
import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.llm.word_encoder import library_encoder, text_groups
from roadcast.session import materialize


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first number, pieces, first sequence, offset) for ``counts`` by length.

    A length is at most ``capacity``.  The work depends on the number of lengths, not of pieces.
    """
    used = dict.fromkeys(counts, 0)  # pieces of a length that have a place
    left = dict(counts)
    by_gap: dict[int, list] = {}  # gap -> entries [sequences, [(length, first number), ...]]
    gaps: list[int] = []

    def put(gap, entry):
        if gap not in by_gap:
            by_gap[gap] = []
            insort(gaps, gap)
        by_gap[gap].append(entry)

    def take(length, n):
        first = used[length]
        used[length] += n
        left[length] -= n
        return length, first

    large = sorted(x for x in counts if 3 * x > capacity)
    for length in reversed(large):
        while left[length]:
            at = bisect_left(large, capacity - length + 1) - 1
            while at >= 0 and not left[large[at]]:
                at -= 1
            partner = large[at] if at >= 0 else None
            if partner == length and left[length] == 1:
                at -= 1
                while at >= 0 and not left[large[at]]:
                    at -= 1
                partner = large[at] if at >= 0 else None
            if partner is None:
                n = left[length]
                put(capacity - length, [n, [take(length, n)]])
            else:
                n = left[length] // 2 if partner == length else min(left[length], left[partner])
                put(capacity - length - partner, [n, [take(length, n), take(partner, n)]])
    for length in sorted((x for x in counts if 3 * x <= capacity), reverse=True):
        while left[length]:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = min(capacity // length, left[length])
                n = left[length] // each
                put(capacity - each * length, [n, [take(length, n) for _ in range(each)]])
                continue
            gap = gaps[at]
            entry = by_gap[gap].pop()
            if not by_gap[gap]:
                del by_gap[gap], gaps[at]
            n = min(entry[0], left[length])
            if n < entry[0]:
                put(gap, [entry[0] - n, [(x, first + n) for x, first in entry[1]]])
            put(gap - length, [n, [*entry[1], take(length, n)]])
    runs, sequence = [], 0
    for gap in gaps:
        for n, pieces in by_gap[gap]:
            offset = 0
            for length, first in pieces:
                runs.append((length, first, n, sequence, offset))
                offset += length
            sequence += n
    return runs


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long"


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, keep_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` ids of each whole ``text`` and its end id.

    Only longer documents are cut, and the first piece takes the remainder.  ``task`` and ``number`` count
    the pieces of a length; ``keep_ids`` adds them packed as ``ids``.
    """

    def cut(batches):
        encode, end = library_encoder(tokenizer_path, True), struct.pack("<I", end_id)
        numbers, task = np.zeros(capacity + 1, np.int64), TaskContext.get().partitionId()
        for batch in batches:
            for doc_ids, texts in text_groups(batch):
                columns = [[] for _ in range(8)]
                for doc_id, ids in zip(doc_ids, encode(texts), strict=True):
                    ids += end
                    total = len(ids) // 4
                    begin, stop, piece = 0, (total - 1) % capacity + 1, 0
                    while begin < total:
                        part, length = ids[4 * begin : 4 * stop], stop - begin
                        row = (doc_id, piece, begin, length, zlib.crc32(part), task, int(numbers[length]), part)
                        for column, value in zip(columns, row, strict=True):
                            column.append(value)
                        numbers[length] += 1
                        begin, stop, piece = stop, stop + capacity, piece + 1
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "number", "ids"]
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
                n = 8 if keep_ids else 7
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns[:n], kinds[:n], strict=True)], names[:n])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(cut, PIECES + ", ids binary" * keep_ids)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, keep_ids: bool = False) -> DataFrame:
    """The place of every piece of every document in sequences of ``capacity`` ids.

    Returns ``doc_id``, ``piece``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``, and with ``keep_ids`` the packed
    ``ids``.  Pieces fill a sequence from 0 without gaps.  A null or empty text is its end
    id alone; repeated rows and rows without ``doc_id`` are packed like others; other
    columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = materialize(tokenised_pieces(docs, tokenizer_path, end_id, capacity, keep_ids), "pieces")
    by_task = materialize(pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece-counts")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most one row per length
    runs = np.array(sorted(plan_sequences(counts, capacity)), np.int64).reshape(-1, 5)
    shared = spark.sparkContext.broadcast(runs)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))

    def place(batches):
        runs = shared.value
        keys = runs[:, 0] << 44 | runs[:, 1]
        for batch in batches:
            table = pa.Table.from_batches([batch])
            length, number = (table[c].to_numpy() for c in ("length", "number"))
            run = runs[np.searchsorted(keys, length << 44 | number, "right") - 1]
            placed = table.drop_columns(["number"]).append_column("sequence_id", pa.array(run[:, 3] + number - run[:, 1]))
            yield from placed.append_column("offset", pa.array(run[:, 4])).to_batches()

    numbered = pieces.join(before, ["length", "task"]).withColumn("number", F.col("number") + F.col("before"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids, "number"]
    kinds = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return numbered.select(columns).mapInArrow(place, kinds + ", sequence_id long, offset long")
