"""Token counts of whole texts without token ids.

The number of tokens of a text is the sum over its pre-tokens, here its words between
white space, which the tokenizer drops and never joins across.  Three steps:

1. Each block of documents becomes one row: its distinct words, spread over buckets by
   hash, and per document how often each occurs.
2. The words go to their buckets, where each task counts a distinct word once.
3. The counts come back to the block, are joined to the frequencies and summed.

Only distinct words travel, packed as one string per block and bucket, so a very common
word is one entry per block.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.word_encoder import load_tokenizer, white_space_words
from roadcast.session import materialize

#: Characters of text in a block; bounds a task's memory.
BLOCK_CHARS = 8_000_000
#: Parts of a block's distinct words.
WORD_BUCKETS = 64
#: Words whose counts a task remembers before it starts anew.
REMEMBERED_WORDS = 1_500_000


def _squeeze(values) -> bytes:
    return zstandard.compress(np.asarray(values, "<u4").tobytes(), 1)


def _expand(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), "<u4").astype(np.int64)


def _block_row(block: int, rows: list, vocabulary: dict, buckets: int) -> dict:
    """One block as a row; words are numbered by bucket, then by first appearance."""
    words = list(vocabulary)
    bucket = np.fromiter((zlib.crc32(w.encode()) % buckets for w in words), np.int64, len(words))
    order = np.argsort(bucket, kind="stable")
    number = np.empty(len(words), np.int64)
    number[order] = np.arange(len(words))
    ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
    ordered = [words[i] for i in order]
    gaps, counts = [], []
    for _, _, codes, freq in rows:
        mine = number[codes]
        by_number = np.argsort(mine)
        gaps.append(np.diff(mine[by_number], prepend=0))
        counts.append(freq[by_number])
    return {
        "block": block,
        "doc_ids": [r[0] for r in rows],
        "n_bytes": [r[1] for r in rows],
        "sizes": _squeeze([len(r[2]) for r in rows]),
        "gaps": _squeeze(np.concatenate(gaps)),
        "counts": _squeeze(np.concatenate(counts)),
        "words": ["\n".join(ordered[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)],
    }


BLOCK_SCHEMA = pa.schema(
    [
        ("block", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_bytes", pa.list_(pa.int64())),
        ("sizes", pa.binary()),
        ("gaps", pa.binary()),
        ("counts", pa.binary()),
        ("words", pa.list_(pa.string())),
    ]
)


def _profile_blocks(buckets: int, block_chars: int):
    def profile(batches):
        block = TaskContext.get().partitionId() << 32
        rows, vocabulary, chars = [], {}, 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                text = text or ""
                codes = [vocabulary.setdefault(w, len(vocabulary)) for w in white_space_words(text)]
                rows.append((doc_id, len(text.encode()), *np.unique(np.array(codes, np.int64), return_counts=True)))
                chars += len(text) + 100
                if chars >= block_chars:
                    yield pa.RecordBatch.from_pylist([_block_row(block, rows, vocabulary, buckets)], BLOCK_SCHEMA)
                    block, rows, vocabulary, chars = block + 1, [], {}, 0
        if rows:
            yield pa.RecordBatch.from_pylist([_block_row(block, rows, vocabulary, buckets)], BLOCK_SCHEMA)

    return profile


def _count_pieces(tokenizer_path: str):
    def count(batches):
        tokenizer, known = load_tokenizer(tokenizer_path), {}
        for batch in batches:
            pieces = []
            for joined in batch.column(2).to_pylist():
                words = joined.split("\n")
                new = [w for w in words if w not in known]
                for at in range(0, len(new), 20_000):
                    part = new[at : at + 20_000]
                    known.update(zip(part, map(len, tokenizer.encode_batch_fast(part, add_special_tokens=False)), strict=True))
                pieces.append(_squeeze([known[w] for w in words]))
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(pieces, pa.binary())], ["block", "bucket", "pieces"])

    return count


def _sum_pieces(batches):
    for batch in batches:
        for row in batch.to_pylist():
            sizes = _expand(row["sizes"])
            totals = np.zeros(len(sizes), np.int64)
            if sizes.sum():
                pieces = np.concatenate([_expand(p["pieces"]) for p in row["pieces"]])
                gaps, full = _expand(row["gaps"]), sizes > 0
                starts = np.cumsum(sizes) - sizes
                running = np.cumsum(gaps)
                before = np.where(starts > 0, running[starts - 1], 0)
                numbers = running - np.repeat(before, sizes)
                totals[full] = np.add.reduceat(pieces[numbers] * _expand(row["counts"]), starts[full])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(row["n_bytes"], pa.int64()), pa.array(totals, pa.int64())],
                ["doc_id", "n_bytes", "n_tokens"],
            )


def count_tokens(docs: DataFrame, tokenizer_path: str, buckets: int = WORD_BUCKETS, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row's whole ``text``.

    The counts equal ``len(tokenizer.encode(text, add_special_tokens=False))`` for a
    tokenizer that drops white space.  Each input row gives one row, repeated rows and
    null ids too; a null or empty text has 0 bytes and tokens; other columns are ignored.
    ``buckets`` divides each block's distinct words.  Where there are more shuffle partitions
    than buckets, several tasks share a bucket, each with its own blocks, so that blocks do not
    break into ever smaller rows as the cluster grows.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = -(-tasks // buckets)
    blocks = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _profile_blocks(buckets, block_chars),
        "block long, doc_ids array<long>, n_bytes array<long>, sizes binary, gaps binary, counts binary, words array<string>",
    )
    blocks = materialize(blocks, "token-blocks")
    counted = (
        blocks.select("block", F.posexplode("words").alias("bucket", "word"))
        .where("word != ''")
        .repartition(max(tasks, buckets), "bucket", F.pmod(F.hash("block"), F.lit(shares)))
        .mapInArrow(_count_pieces(tokenizer_path), "block long, bucket int, pieces binary")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list(F.struct("bucket", "pieces"))).alias("pieces"))
    )
    return blocks.drop("words").join(counted, "block", "left").mapInArrow(_sum_pieces, "doc_id long, n_bytes long, n_tokens long")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
