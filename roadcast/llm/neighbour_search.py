"""Approximate nearest neighbours by inner product over learned partitions.

A neighbour graph of a bounded sample is cut into parts of about equal size, so that most
links stay inside a part.  A small softmax classifier learns in which parts a vector's
neighbours lie.  It places every row of the table in one part and sends each query to the most
probable parts, as many as the sample needs to reach the recall asked for.  There all
rows are ranked by their exact inner products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.session import materialize

SAMPLE_ROWS = 10_000
MOST_PARTS = 40
GRAPH_LINKS = 20
#: Share of the sample's neighbours that the parts searched must hold.
SAMPLE_RECALL = 0.97
#: Rows and queries that one ranking task holds.
BLOCK_ROWS, BLOCK_QUERIES = 16_384, 4_096


@dataclass
class Router:
    """A linear softmax classifier from vectors to parts, and how many parts to search."""

    weights: np.ndarray
    probes: int

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, most probable first."""
        return np.argsort(-(vectors @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def neighbour_graph(vectors: np.ndarray, links: int) -> np.ndarray:
    """For each vector, the ``links`` others with the largest inner product."""
    out = []
    for at in range(0, len(vectors), 500):
        scores = vectors[at : at + 500] @ vectors.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        out.append(np.argpartition(-scores, links - 1, axis=1)[:, :links].copy())  # a view would keep all of it
    return np.concatenate(out)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 20) -> np.ndarray:
    """Cut the graph into ``parts`` of about equal size with few links between them.

    It starts from halves along the direction of largest spread and then moves vertices
    to the part that most of their neighbours are in, while that part has room.
    """
    part, groups = np.zeros(len(vectors), np.int64), [(np.arange(len(vectors)), 0, parts)]
    while groups:
        rows, first, n = groups.pop()
        if n == 1:
            part[rows] = first
            continue
        centred = vectors[rows] - vectors[rows].mean(axis=0)
        direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        ranked = rows[np.argsort(centred @ direction, kind="stable")]
        cut = len(rows) * (n // 2) // n
        groups += [(ranked[:cut], first, n // 2), (ranked[cut:], first + n // 2, n - n // 2)]
    room = int(1.2 * len(vectors) / parts) + 1
    both = np.concatenate([np.stack([np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()]), np.stack([graph.ravel(), np.repeat(np.arange(len(graph)), graph.shape[1])])], axis=1)
    for _ in range(rounds):
        near = np.bincount(both[0] * parts + part[both[1]], minlength=len(part) * parts).reshape(-1, parts)
        gain = near.max(axis=1) - near[np.arange(len(part)), part]
        sizes, moved = np.bincount(part, minlength=parts), 0
        for row in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain)]:
            to = near[row].argmax()
            if sizes[to] < room:
                sizes[to] += 1
                sizes[part[row]] -= 1
                part[row], moved = to, moved + 1
        if moved < len(part) // 500:
            break
    return part


def fit_router(vectors: np.ndarray, parts: int, recall: float = SAMPLE_RECALL, steps: int = 300) -> Router:
    """Learn the parts of a sample's neighbour graph and how many to search."""
    if parts < 2:
        return Router(np.zeros((vectors.shape[1] + 1, 1)), 1)
    vectors = vectors.astype(np.float32)
    graph = neighbour_graph(vectors, min(GRAPH_LINKS, len(vectors) - 1))
    part = balanced_parts(vectors, graph, parts)
    rows = np.arange(len(vectors))
    wanted = np.bincount((rows[:, None] * parts + part[graph]).ravel(), minlength=len(rows) * parts).reshape(-1, parts)
    wanted = (wanted + (part[:, None] == np.arange(parts)) * 2).astype(np.float32)
    wanted /= wanted.sum(axis=1, keepdims=True)
    scale = np.abs(vectors).mean() * np.sqrt(vectors.shape[1]) or 1
    inputs = np.hstack([vectors / scale, np.ones((len(rows), 1), np.float32)])
    weights = np.zeros((inputs.shape[1], parts), np.float32)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):  # Adam on the cross entropy
        logits = inputs @ weights
        likely = np.exp(logits - logits.max(axis=1, keepdims=True))
        slope = inputs.T @ (likely / likely.sum(axis=1, keepdims=True) - wanted) / len(rows)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    weights = weights.astype(np.float64)
    weights[:-1] /= scale
    router = Router(weights, parts)
    order = router.order(vectors)
    rank = np.argsort(order, axis=1)  # when a part is searched
    found = np.take_along_axis(rank, order[:, 0][graph], axis=1)
    share = np.cumsum(np.bincount(found.ravel(), minlength=parts)) / found.size
    router.probes = int(np.searchsorted(share, recall)) + 1
    return router


def _matrix(column) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<f8").reshape(len(column), -1)


def _rank(k: int):
    def rank(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            asked, vectors = _matrix(queries["query_vector"]), _matrix(rows["row_vector"])
            query_ids, ids = queries["query_id"].to_numpy(), rows["row_id"].to_numpy()
            for at in range(0, len(asked), 256):
                scores = asked[at : at + 256] @ vectors.T
                scores[query_ids[at : at + 256, None] == ids[None, :]] = -np.inf
                bound = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
                for i, row in enumerate(scores):
                    # A product of two blocks may round by position; near ties are computed anew, each in the same way.
                    near = np.flatnonzero((row >= bound[i] - 1e-9 * (1 + abs(bound[i]) if np.isfinite(bound[i]) else 1)) & (row > -np.inf))
                    exact = (vectors[near] * asked[at + i]).sum(axis=1)
                    best = np.lexsort((ids[near], -exact))[:k]
                    out.append(pd.DataFrame({"query_id": query_ids[at + i], "vec_id": ids[near][best], "score": exact[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return rank


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, sample_rows: int = SAMPLE_ROWS, recall: float = SAMPLE_RECALL) -> DataFrame:
    """The ``k`` nearest rows found for each query among all other rows of ``vectors``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` is a condition on
    ``vec_id``.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    inner product in double precision; ties go to the smaller ``vec_id``.  Vectors that are null or zero,
    or hold a null or non-finite component, take no part, nor do rows
    without ``vec_id`` and vectors of another length than most have.  Rows that repeat an id count once, by their largest score.
    The router is fitted on at most ``sample_rows`` rows, chosen by a hash of their id.
    """
    spark = vectors.sparkSession
    valid = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector")).where("vec_id IS NOT NULL").where(valid)
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = usual["size"] if usual else 0
    rows = rows.where(F.size("vector") == size)
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).collect()
    known = np.array([r["vector"] for r in sample]).reshape(-1, max(size, 1))
    router = fit_router(known, min(MOST_PARTS, len(known) // 250), recall)

    def place(batches):
        for batch in batches:
            data = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            packed = [x.tobytes() for x in data.astype("<f8")]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary()), pa.array(router.order(data).astype(np.int32).tolist(), pa.list_(pa.int32()))], ["vec_id", "vector", "parts"])

    placed = materialize(rows.mapInArrow(place, "vec_id long, vector binary, parts array<int>"), "vector-parts")
    index = placed.select("vec_id", "vector", F.col("parts")[0].alias("part"))
    sizes = dict(index.groupBy("part").count().collect())  # one row per part
    queries = placed.where(is_query)
    # A query searches its most probable parts, and more while they hold too few rows.
    by_part = F.array(*[F.lit(sizes.get(p, 0)).cast("long") for p in range(max(1, router.weights.shape[1]))])
    enough = F.filter(
        F.sequence(F.lit(router.probes), F.greatest(F.size("parts"), F.lit(router.probes))),
        lambda n: F.aggregate(F.slice("parts", 1, n), F.lit(0).cast("long"), lambda total, p: total + F.get(by_part, p)) > k,
    )
    searched = F.slice("parts", 1, F.coalesce(F.get(enough, F.lit(0)), F.size("parts")))
    queries = queries.select("vec_id", "vector", F.explode(searched).alias("part"))
    asked = dict(queries.groupBy("part").count().collect())
    blocks = [(p, -(-n // BLOCK_ROWS), -(-asked.get(p, 0) // BLOCK_QUERIES)) for p, n in sizes.items()]
    blocks = F.broadcast(spark.createDataFrame(blocks, "part int, row_blocks int, query_blocks int"))

    def dealt(table: DataFrame, own: str, other: str, side: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        table = table.join(blocks, "part").where("row_blocks > 0 AND query_blocks > 0")
        table = table.withColumn("own", F.pmod(F.xxhash64("vec_id"), own).cast("int"))
        return table.select("part", F.col("own").alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other), F.col("vec_id").alias(f"{side}_id"), F.col("vector").alias(f"{side}_vector"))

    keys = ["part", "row_blocks", "query_blocks"]
    found = (
        dealt(queries, "query_blocks", "row_blocks", "query")
        .groupBy(*keys)
        .cogroup(dealt(index, "row_blocks", "query_blocks", "row").groupBy(*keys))
        .applyInPandas(_rank(k), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
