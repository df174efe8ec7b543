"""Exact deduplication through an index of text digests that takes inserts and deletes.

The index is a table with one row per bucket of digests: a cuckoo filter of 16-bit
fingerprints and the bucket's content, its full SHA-256 digests with the kept document
and the number of documents of each.  A digest that misses the filter is new without a
look at the content; a hit is verified against the content.  A filter that overflows is
rebuilt at twice its size from the stored digests.
"""

from __future__ import annotations

import random
from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.session import materialize

#: Digests in a bucket of a new index, about; bounds the memory of a task.
BUCKET_DIGESTS = 50_000
SLOTS = 4
MAX_MOVES = 200


class CuckooFilter:
    """Fingerprints of digests, each in one of two places; 0 is a free slot."""

    def __init__(self, capacity: int, table: bytes | None = None):
        if table is None:
            places = 1 << max(2, (max(1, int(capacity / 0.85)) // SLOTS).bit_length())
            table = bytes(2 * SLOTS * places)
        self.table = array("H", table)
        self.mask = len(self.table) // SLOTS - 1
        self.moves = random.Random(len(self.table))

    @staticmethod
    def _other(place: int, print_: int) -> int:
        return place ^ (print_ * 0x5BD1E995)

    def _parts(self, digest: bytes) -> tuple[int, int, int]:
        print_ = int.from_bytes(digest[-2:], "little") or 1
        first = int.from_bytes(digest[-10:-2], "little")
        return print_, (first & self.mask) * SLOTS, (self._other(first, print_) & self.mask) * SLOTS

    def __contains__(self, digest: bytes) -> bool:
        print_, a, b = self._parts(digest)
        return print_ in self.table[a : a + SLOTS] or print_ in self.table[b : b + SLOTS]

    def add(self, digest: bytes) -> bool:
        """False if the filter overflowed; it must then be rebuilt from stored digests."""
        print_, a, b = self._parts(digest)
        table = self.table
        for at in (*range(a, a + SLOTS), *range(b, b + SLOTS)):
            if not table[at]:
                table[at] = print_
                return True
        place = b // SLOTS
        for _ in range(MAX_MOVES):
            at = place * SLOTS + self.moves.randrange(SLOTS)
            print_, table[at] = table[at], print_
            place = self._other(place, print_) & self.mask
            for free in range(place * SLOTS, place * SLOTS + SLOTS):
                if not table[free]:
                    table[free] = print_
                    return True
        return False

    def remove(self, digest: bytes) -> None:
        """Forget one stored digest."""
        print_, a, b = self._parts(digest)
        for at in (*range(a, a + SLOTS), *range(b, b + SLOTS)):
            if self.table[at] == print_:
                self.table[at] = 0
                return


class DigestBucket:
    """One bucket: its filter and its content, digest to [kept document, documents]."""

    def __init__(self, row: dict | None = None, expected: int = 0):
        self.content: dict[bytes, list[int]] = {}
        if row is None:
            self.filter = CuckooFilter(expected)
            return
        digests, kept, sizes = row["digests"], np.frombuffer(row["kept"], "<i8"), np.frombuffer(row["sizes"], "<i8")
        for i, pair in enumerate(zip(kept.tolist(), sizes.tolist(), strict=True)):
            self.content[digests[32 * i : 32 * i + 32]] = list(pair)
        self.filter = CuckooFilter(0, row["filter"])

    def insert(self, digest: bytes, keep_id: int, size: int) -> bool:
        """Add documents of a digest; True if the digest was not live before."""
        if digest in self.filter and (known := self.content.get(digest)):
            known[0], known[1] = min(known[0], keep_id), known[1] + size
            return False
        self.content[digest] = [keep_id, size]
        if not self.filter.add(digest):
            self._rebuild()
        return True

    def count(self, digest: bytes, size: int) -> None:
        """Add documents without an id to a live digest; others are left out."""
        if digest in self.filter and (known := self.content.get(digest)):
            known[1] += size

    def delete(self, digest: bytes) -> bool:
        """Remove a digest with all its documents; False if it was not live."""
        if digest not in self.filter or digest not in self.content:
            return False
        del self.content[digest]
        self.filter.remove(digest)
        return True

    def _rebuild(self) -> None:
        size = len(self.filter.table)
        while True:
            self.filter = CuckooFilter(0, bytes(2 * 2 * size))
            if all([self.filter.add(d) for d in self.content]):
                return
            size *= 2

    def row(self, bucket: int) -> dict:
        pairs = np.array(list(self.content.values()), "<i8").reshape(-1, 2)
        return {
            "bucket": bucket,
            "filter": self.filter.table.tobytes(),
            "digests": b"".join(self.content),
            "kept": pairs[:, 0].tobytes(),
            "sizes": pairs[:, 1].tobytes(),
        }


INDEX = "bucket int, filter binary, digests binary, kept binary, sizes binary"


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the SHA-256 ``digest`` of each text with its white space runs as one blank.

    White space is blank and the control characters 9 to 13; a null text counts as empty.
    """
    text = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"))


def _with_bucket(digests: DataFrame, n_buckets: int) -> DataFrame:
    return digests.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(n_buckets)).cast("int"))


def insert_digests(digests: DataFrame, index: DataFrame | None = None, n_buckets: int | None = None) -> DataFrame:
    """The index after the documents of ``digests`` (``doc_id``, ``digest``) came in.

    Documents are counted per digest in each partition before any digest moves, so a text
    that fills a third of the table is one row per partition; the bucket's filter and
    content find the copies among those.  ``n_buckets`` must be that of ``index``; a new
    index gets about ``BUCKET_DIGESTS`` digests a bucket.
    """
    groups = digests.withColumn("part", F.spark_partition_id()).groupBy("digest", "part").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("n"))
    if index is None:
        if n_buckets is None:
            groups = materialize(groups, "digest-groups")
            n_buckets = max(1, -(-groups.agg(F.approx_count_distinct("digest")).first()[0] // BUCKET_DIGESTS))
        index = digests.sparkSession.createDataFrame([], INDEX)

    def insert(key, stored, incoming):
        rows = stored.to_dict("records")
        bucket = DigestBucket(rows[0] if rows else None, incoming.digest.nunique())
        named = incoming[incoming.named]
        for digest, keep_id, n in zip(named.digest, named.keep_id.tolist(), named.n.tolist(), strict=True):
            bucket.insert(bytes(digest), keep_id, n)
        unnamed = incoming[~incoming.named]
        for digest, n in zip(unnamed.digest, unnamed.n.tolist(), strict=True):
            bucket.count(bytes(digest), n)
        return pd.DataFrame([bucket.row(key[0])])

    # A null would turn the ids of a bucket into floating-point numbers.
    groups = groups.select("digest", F.coalesce("keep_id", F.lit(0)).alias("keep_id"), F.col("keep_id").isNotNull().alias("named"), "n")
    incoming = _with_bucket(groups, n_buckets)
    return index.groupBy("bucket").cogroup(incoming.groupBy("bucket")).applyInPandas(insert, INDEX)


def delete_digests(index: DataFrame, digests: DataFrame, n_buckets: int) -> DataFrame:
    """The index without the given digests (column ``digest``); unknown ones change nothing."""

    def delete(key, stored, gone):
        rows = stored.to_dict("records")
        if not rows:
            return pd.DataFrame(columns=["bucket", "filter", "digests", "kept", "sizes"])
        bucket = DigestBucket(rows[0])
        for digest in gone.digest:
            bucket.delete(bytes(digest))
        return pd.DataFrame([bucket.row(key[0])])

    gone = _with_bucket(digests.select("digest").distinct(), n_buckets)
    return index.groupBy("bucket").cogroup(gone.groupBy("bucket")).applyInPandas(delete, INDEX)


def live_digests(index: DataFrame) -> DataFrame:
    """The content of all buckets: ``digest``, ``keep_id`` and ``group_size``."""

    def unpack(batches):
        for batch in batches:
            for row in batch.to_pylist():
                digests = row["digests"]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([digests[i : i + 32] for i in range(0, len(digests), 32)], pa.binary()),
                        pa.array(np.frombuffer(row["kept"], "<i8")),
                        pa.array(np.frombuffer(row["sizes"], "<i8")),
                    ],
                    ["digest", "keep_id", "group_size"],
                )

    return index.mapInArrow(unpack, "digest binary, keep_id long, group_size long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of ``docs``, which document of equal text stays.

    Returns ``doc_id``, ``keep_id`` (smallest ``doc_id`` of the equal texts),
    ``group_size`` (their rows), ``kept`` and ``text_sha256``.  Repeated rows count and
    return as often as they occur.  Rows without ``doc_id`` are left out unless their
    text also has a row with one; other columns are ignored.
    """
    digests = materialize(text_digests(docs), "text-digests")
    live = live_digests(insert_digests(digests))
    return digests.join(live, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
