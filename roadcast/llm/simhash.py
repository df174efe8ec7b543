"""Near-duplicate documents by SimHash fingerprints, found through a Golay code.

1. A text's fingerprint has 64 bits; each is the majority over the hashes of its word shingles.
2. Fingerprints link at two or fewer differing bits.  Cut into three segments, two such
   fingerprints agree on at least one segment and differ in at most two bits of the next.
   The Golay code has a codeword within three bits of every word of 23 bits, so two words that
   differ in two bits both lie within four bits of a common codeword.  A segment has one
   such codeword or six.  Their indices, each with the exact segment before, are the
   fingerprint's keys: every pair to link shares a key.
3. Fingerprints that share a key are compared exactly.  A key with many fingerprints is
   split: two of them differ in at most two bits only if one flipped bit (or none) turns both
   into the same word, and at most 65 fingerprints can do so.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.components import connected_components
from roadcast.llm.word_encoder import text_groups
from roadcast.session import materialize

HASH_SEED = 42
#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MOST_ERRORS = 2
#: Generator polynomial of the binary Golay code of 23 bits, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR, CODE_BITS, CHECK_BITS = 0b101011100011, 23, 11
#: Fingerprints of a key that are compared pair by pair.
MOST_COMPARED = 64
SHINGLES_AT_ONCE = 1 << 15


def fingerprint(text: str, words_each: int) -> int:
    """The fingerprint of a text's word shingles, repeats included.

    Words stand between ASCII white space and A-Z count as a-z.  A text of fewer words is one
    shingle; without words the fingerprint is zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(words_each, len(words))
    stops = ends[width - 1 :].tolist()
    starts = [0, *(ends[: len(words) - width] + 1).tolist()]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(stops), SHINGLES_AT_ONCE):
        shingles = map(joined.__getitem__, map(slice, starts[at : at + SHINGLES_AT_ONCE], stops[at : at + SHINGLES_AT_ONCE]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(stops), bitorder="little").view("<u8")[0])


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainders by the generator polynomial; zero for codewords."""
    words = words.copy()
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - CHECK_BITS), 0)
    return words


@lru_cache(maxsize=1)
def error_patterns() -> np.ndarray:
    """For each remainder, the patterns of up to four flipped bits that have it: one or six, padded with -1."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(CODE_BITS), n)])
    table, filled = np.full((1 << CHECK_BITS, 6), -1), np.zeros(1 << CHECK_BITS, int)
    for pattern, at in zip(patterns.tolist(), _remainder(patterns).tolist(), strict=True):
        table[at, filled[at]] = pattern
        filled[at] += 1
    return table


def golay_keys(fingerprints: np.ndarray) -> list[np.ndarray]:
    """The keys of each fingerprint: an exact segment with the codewords near the next one."""
    words = fingerprints.view(np.uint64)
    parts = [(words >> np.uint64(first) & np.uint64((1 << width) - 1)).astype(np.int64) for first, width in SEGMENTS]
    keys, real = [], []
    for i, exact in enumerate(parts):
        fuzzy = parts[(i + 1) % len(parts)]
        patterns = error_patterns()[_remainder(fuzzy)]
        codewords = (fuzzy[:, None] ^ patterns) >> CHECK_BITS  # the upper bits number a codeword
        keys.append((i << 22 | exact[:, None]) << (CODE_BITS - CHECK_BITS) | codewords)
        real.append(patterns >= 0)
    return [k[r] for k, r in zip(np.hstack(keys), np.hstack(real), strict=True)]


def document_fingerprints(docs: DataFrame, words_each: int = 3) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` of each whole ``text``; null counts as empty."""

    def features(batches):
        for batch in batches:
            for doc_ids, texts in text_groups(batch):
                prints = np.array([fingerprint(t, words_each) for t in texts], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(prints)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(features, "doc_id long, fingerprint long")


def _with_keys(batches):
    for batch in batches:
        keys = golay_keys(batch.column(0).to_numpy())
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.list_(pa.int64()))], ["fingerprint", "keys"])


def fingerprint_links(prints: DataFrame, most_compared: int = MOST_COMPARED) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values at two or fewer differing bits."""
    keyed = prints.mapInArrow(_with_keys, "fingerprint long, keys array<long>").select("fingerprint", F.explode("keys").alias("key"))
    keyed = materialize(keyed, "fingerprint-keys")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")

    few = keyed.join(sizes.where(F.col("n") <= most_compared), "key").groupBy("key").agg(F.array_sort(F.collect_list("fingerprint")).alias("all"))
    close = F.expr(f"transform(all, a -> struct(a, filter(all, b -> b > a AND bit_count(a ^ b) <= {MOST_ERRORS}) AS near))")
    compared = few.select(F.inline(close)).select("a", F.explode("near").alias("b"))

    # The prints of a crowded key meet at the words one flipped bit away.
    flipped = F.expr("concat(array(fingerprint), transform(sequence(0, 63), i -> fingerprint ^ shiftleft(1L, i)))")
    crowded = keyed.join(sizes.where(F.col("n") > most_compared), "key").select("fingerprint").distinct()
    meeting = crowded.select("fingerprint", F.explode(flipped).alias("word")).groupBy("word").agg(F.collect_list("fingerprint").alias("all")).where("size(all) > 1")
    met = meeting.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a != b")
    return compared.unionByName(met).distinct()


def simhash_duplicates(docs: DataFrame, words_each: int = 3, most_compared: int = MOST_COMPARED) -> DataFrame:
    """The near-duplicate group of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the
    smallest ``doc_id`` reachable over links, itself included.  Null, empty and blank texts
    have fingerprint zero and are linked like any other.  Repeated rows return as often as they
    occur; rows without ``doc_id`` are left out; other columns are ignored; an empty table
    gives no rows.
    """
    prints = materialize(document_fingerprints(docs.where("doc_id IS NOT NULL"), words_each), "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    links = fingerprint_links(nodes.select("fingerprint"), most_compared)
    # Groups are found among fingerprints; the smallest document of each names the group.
    groups = connected_components(links).select(F.col("node").alias("fingerprint"), "component")
    grouped = nodes.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    names = grouped.groupBy("component").agg(F.min("node").alias("component_id"))
    named = grouped.join(names, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
