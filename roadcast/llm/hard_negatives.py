"""Hard negatives for contrastive training, by exact integer inner products.

Vectors are scaled to integers.  Every anchor is compared with all rows, in blocks.  Within a
block the components of several rows are made non-negative and packed into separate bit
fields of one wide number, so each component of an anchor is multiplied once for all of
them; the fields of the summed products, freed of the offset, are the exact scores.

A first pass finds each anchor's positives, the nearest rows of its own label.  A second one
finds, for each positive, the nearest rows of other labels whose score lies in a given range
below the positive's: closer ones may be unlabelled positives, farther ones teach little.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.session import materialize

#: Rows and anchors that one task compares at a time.
BLOCK_ROWS, BLOCK_ANCHORS = 8_192, 4_096
#: Larger scaled components don't give exact scores in 64 bits.
LARGEST = 1 << 25
#: Whole numbers below 2^53 are exact as doubles, which multiply fastest; wider ones stay integers.
EXACT_DOUBLE, EXACT_INTEGER = 53, 63


@dataclass(frozen=True)
class Mining:
    """How many positives and negatives to find, and the range of negative scores in percent of the positive's."""

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of integer ``anchors`` with integer ``rows``, one line per anchor."""
    n, size = rows.shape
    low = int(min(anchors.min(), rows.min()))
    left, right = anchors - low, rows - low
    width = max(1, (int(left.max()) * int(right.max()) * size).bit_length())
    exact = EXACT_DOUBLE if width <= EXACT_DOUBLE else EXACT_INTEGER
    fields = max(1, exact // width)
    packed = np.zeros((-(-n // fields), size), np.int64)
    for field in range(fields):
        part = right[field::fields]
        packed[: len(part)] += part << (field * width)
    kind = np.float64 if exact == EXACT_DOUBLE else np.int64
    sums = (left.astype(kind) @ packed.T.astype(kind)).astype(np.int64)
    scores = np.empty((len(anchors), len(packed) * fields), np.int64)
    for field in range(fields):
        scores[:, field::fields] = sums >> (field * width) & ((1 << width) - 1)
    # a b = (a - low)(b - low) + low (a + b) - low^2, summed over the components
    return scores[:, :n] + low * (anchors.sum(axis=1)[:, None] + rows.sum(axis=1)[None, :]) - size * low * low


def first_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest scores; ties go to the smaller id."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def _matrix(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<i8").reshape(len(column), -1)


def _scored(anchors: pd.DataFrame, rows: pd.DataFrame):
    """Each anchor's record with its scores over the rows."""
    vectors = _matrix(rows["vector"])
    for at in range(0, len(anchors), 256):
        part = anchors.iloc[at : at + 256]
        yield from zip(part.itertuples(index=False), packed_products(_matrix(part["vector"]), vectors), strict=True)


def _find_positives(mining: Mining):
    def find(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out, ids, labels = [], rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        for anchor, scores in _scored(anchors, rows) if len(rows) else ():
            same = np.flatnonzero((labels == anchor.label) & (ids != anchor.vec_id))
            best = same[first_rows(scores[same], ids[same], mining.positives)]
            out += [(anchor.vec_id, int(ids[i]), int(scores[i])) for i in best]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "positive_score"], dtype="int64")

    return find


def _find_negatives(mining: Mining):
    def find(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out, ids, labels = [], rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        for anchor, scores in _scored(anchors, rows) if len(rows) else ():
            others = np.flatnonzero(labels != anchor.label)
            found, found_ids = scores[others], ids[others]
            for positive in anchor.positives:
                score = int(positive["positive_score"])
                # Whole bounds, so that no score is multiplied.
                least, most = -(-mining.least_percent * score // 100), mining.most_percent * score // 100
                fit = np.flatnonzero((found >= least) & (found <= most))
                best = fit[first_rows(found[fit], found_ids[fit], mining.negatives)]
                out += [(anchor.vec_id, positive["positive_id"], int(found_ids[i]), score, int(found[i])) for i in best]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"], dtype="int64")

    return find


def _best(found: DataFrame, keys: list[str], score: str, row_id: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor, scale: int = 256, mining: Mining | None = None) -> DataFrame:
    """Negatives for each anchor and positive among the rows of ``vectors``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` is a condition on
    ``vec_id``.  A component x counts as floor(``scale`` x), and a score is the inner product of two
    such vectors.  Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``; higher scores come first, ties go to the smaller id.

    Rows take no part without ``vec_id`` or label, with a null vector, with a null, non-finite or too
    large component (``LARGEST``), or with another length than most vectors have.  Of rows that
    repeat an id, the one with the smallest label and vector counts.  Anchors without a
    positive, and positives without a negative in range, give no rows.
    """
    mining = mining or Mining()
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * scale))
    fits = F.forall(F.col("embedding").cast("array<double>"), lambda x: x.isNotNull() & (F.abs(x) < LARGEST / scale))
    rows = vectors.where(fits).select(F.col("vec_id").cast("long"), F.col("label").cast("long"), scaled.alias("vector")).where(
        "vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0"
    )
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (usual["size"] if usual else 0))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")

    def pack(batches):
        for batch in batches:
            yield batch.assign(vector=[np.asarray(v, "<i8").tobytes() for v in batch["vector"]])

    rows = materialize(rows.mapInPandas(pack, "vec_id long, label long, vector binary"), "scaled-vectors")
    anchors = rows.where(is_anchor)
    row_blocks, anchor_blocks = max(1, -(-rows.count() // BLOCK_ROWS)), max(1, -(-anchors.count() // BLOCK_ANCHORS))

    def dealt(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        block = F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int")
        return table.select("*", block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other)).groupBy("row_block", "anchor_block")

    def compare(anchors: DataFrame, find, schema: str) -> DataFrame:
        asked = dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks)
        return asked.cogroup(dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks)).applyInPandas(find, schema)

    positives = compare(anchors, _find_positives(mining), "anchor_id long, positive_id long, positive_score long")
    positives = _best(positives, ["anchor_id"], "positive_score", "positive_id", mining.positives)
    chosen = positives.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = materialize(anchors.join(chosen.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), "anchors-with-positives")
    kinds = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    negatives = compare(asked, _find_negatives(mining), kinds)
    best = _best(negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id", mining.negatives)
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
