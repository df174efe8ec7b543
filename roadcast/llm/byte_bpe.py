"""Byte-level BPE encoding and decoding from a file of ranks.

A text is split by the vocabulary's pattern.  A pre-token that is itself in the
vocabulary is found through a minimal perfect hash; any other is merged from its bytes,
lowest rank first, with a heap over a linked list of parts.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache

import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.word_encoder import SPLIT_PATTERN, WordEncoder, blank_led_words, pack_ids, text_groups


#: Memory for remembered words; merging a word anew costs more here than in a library.
MEMO_BYTES = 100_000_000


class PerfectHash:
    """A minimal perfect hash of byte strings: n keys in n slots.

    Keys share a bucket by one hash; per bucket, the first seed that sends all its keys
    to free slots is kept.  Buckets of one key name their slot directly.
    """

    def __init__(self, keys: list[bytes]):
        self.n, self.n_buckets = len(keys), max(1, len(keys) // 3)
        self.keys: list[bytes | None] = [None] * self.n
        self.seeds = [0] * self.n_buckets
        buckets: dict[int, list[bytes]] = {}
        for key in keys:
            buckets.setdefault(xxhash.xxh3_64_intdigest(key) % self.n_buckets, []).append(key)
        free = None
        for bucket, members in sorted(buckets.items(), key=lambda b: -len(b[1])):
            if len(members) == 1:
                free = free or [i for i, k in enumerate(self.keys) if k is None]
                slot = free.pop()
                self.seeds[bucket], self.keys[slot] = -1 - slot, members[0]
                continue
            seed = 1
            while True:
                slots = {xxhash.xxh3_64_intdigest(k, seed) % self.n: k for k in members}
                if len(slots) == len(members) and all(self.keys[s] is None for s in slots):
                    break
                seed += 1
            self.seeds[bucket] = seed
            for slot, key in slots.items():
                self.keys[slot] = key

    def slot(self, key: bytes) -> int:
        """The slot of ``key``, or -1 if it is not among the keys."""
        if not self.n:
            return -1
        seed = self.seeds[xxhash.xxh3_64_intdigest(key) % self.n_buckets]
        slot = -1 - seed if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % self.n
        return slot if self.keys[slot] == key else -1


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a piece: adjacent parts are merged in order of rank, leftmost first."""
    n = len(piece)
    end = list(range(1, n + 1))  # a part begins at i and ends at end[i]; 0 once merged away
    before = list(range(-1, n - 1))
    heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)
    while heap:
        _, i, stop = heapq.heappop(heap)
        middle = end[i]
        if not middle or middle >= n or end[middle] != stop:
            continue  # one of the two parts has changed since
        end[i], end[middle] = stop, 0
        if stop < n:
            before[stop] = i
            if (rank := ranks.get(piece[i : end[stop]])) is not None:
                heapq.heappush(heap, (rank, i, end[stop]))
        if (left := before[i]) >= 0 and (rank := ranks.get(piece[left:stop])) is not None:
            heapq.heappush(heap, (rank, left, stop))
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i : end[i]]])
        i = end[i]
    return ids


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


class Vocabulary:
    """Encodes text by the ranks of a file."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.whole = PerfectHash(list(self.ranks))
        self.id_at = [self.ranks[k] for k in self.whole.keys]
        self.token_bytes = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.encode_texts = WordEncoder(lambda words: [pack_ids(self.encode_word(w)) for w in words], blank_led_words, MEMO_BYTES)

    def encode_word(self, word: str) -> list[int]:
        ids = []
        for piece in (word,) if word[1:].isalpha() and word[0] == " " else self.split(word):  # most words are one piece
            data = piece.encode()
            slot = self.whole.slot(data)
            if slot >= 0:
                ids.append(self.id_at[slot])
            else:
                ids += merge_bytes(data, self.ranks)
        return ids

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.token_bytes.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id`` and ``ids`` of each whole ``text``, without special tokens, and the text ``decoded`` from them.

    Both are binary: ``ids`` holds little-endian unsigned 32-bit integers, four bytes a
    token.  Each input row gives one row; a null or empty text gives empty ``ids``; other
    columns are ignored.
    """

    def encode(batches):
        vocabulary = load_vocabulary(ranks_path)
        for batch in batches:
            for doc_ids, texts in text_groups(batch):
                ids = vocabulary.encode_texts(texts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(ids, pa.binary()), pa.array(map(vocabulary.decode, ids), pa.binary())], ["doc_id", "ids", "decoded"]
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids binary, decoded binary")
