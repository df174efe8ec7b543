"""The prefix trie of all conversations, built as a table.

A node is a distinct sequence of first turns.  Chains of nodes with one child each and no
conversation ending among them are stored as one compacted node: an edge that holds the hash
of every prefix along it.  As in a z-fast trie, an edge is found by its handle, the hash of the prefix whose
length is the "fattest" number (divisible by the highest power of two) on the edge.

Conversations are inserted in batches.  All pending ones search for the edge where they
leave the trie at the same time, by a fat binary search: one join with the handles per bit
of the longest length.  Of those that continue alike from the same place, one becomes a new
edge; edges are split where conversations leave or end; the others go to the next batch.
Each batch takes every pending conversation at least one branching deeper.

Counts are then summed up the trie by doubling the distance to the ancestor that takes
them, and edges are expanded to nodes.
"""

from __future__ import annotations

import hashlib
from itertools import accumulate, chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.session import materialize

EDGE = "top int, depth int, parent binary, before long, hashes array<binary>, totals array<long>"
#: Ids that are joined to one text before a list of ids is hashed.
IDS_EACH = 4096
NOTHING = hashlib.sha256(b"").hexdigest()


def fattest(low: str, high: str) -> Column:
    """The number in (low, high] divisible by the highest power of two."""
    return F.expr(f"{high} & shiftleft(-1, length(bin({low} ^ {high})) - 1)")


def _chain_hashes(batches):
    for batch in batches:
        digests, sizes = batch.column(1).to_pylist(), batch.column(2).to_pylist()
        hashes = [list(accumulate(d, lambda a, b: hashlib.md5(a + b).digest(), initial=b""))[1:] for d in digests]
        totals = [list(accumulate(s)) for s in sizes]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([h[-1] if h else b"" for h in hashes], pa.binary()), pa.array(hashes, pa.list_(pa.binary())), pa.array(totals, pa.list_(pa.int64()))],
            ["conv_id", "path", "hashes", "totals"],
        )


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation the hash of each of its prefixes and the bytes up to there; ``path`` is the last hash."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.select(F.col("conv_id").cast("long"), F.struct(F.col("turn").cast("long"), digest.alias("digest"), F.octet_length(text).cast("long").alias("size")).alias("entry"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    whole = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("entries"))
    kinds = "conv_id long, path binary, hashes array<binary>, totals array<long>"
    return whole.select("conv_id", "entries.digest", "entries.size").mapInArrow(_chain_hashes, kinds)


def _locate(pending: DataFrame, edges: DataFrame, longest: int) -> DataFrame:
    """Each pending path with ``at``, the depth where it leaves the trie, and the edge it is on there.

    Depth ``low`` of a path is known to be the end of an edge.
    """
    handles = edges.select(
        F.get("hashes", fattest("top", "depth") - F.col("top") - 1).alias("handle"), F.col("top").alias("edge_top"), F.col("depth").alias("edge_depth"), F.get("hashes", F.size("hashes") - 1).alias("extent")
    )
    found = pending.withColumn("high", F.col("length"))
    for _ in range(longest.bit_length()):
        probe = F.when(F.col("low") < F.col("high"), fattest("low", "high"))
        found = found.withColumn("probe", probe).withColumn("handle", F.get("hashes", F.col("probe") - 1)).join(handles, "handle", "left")
        # A path either passes the edge found, leaves within it, or has no edge with that handle.
        passed = F.col("extent") == F.get("hashes", F.col("edge_depth") - 1)
        left_within = F.col("edge_top").isNotNull()
        found = found.select(
            *pending.drop("low").columns,
            F.when(passed, F.col("edge_depth")).when(left_within, F.col("edge_top")).otherwise(F.col("low")).alias("low"),
            F.when(passed | F.col("probe").isNull(), F.col("high")).when(left_within, F.col("edge_top")).otherwise(F.col("probe") - 1).alias("high"),
        )
    below = edges.select(F.get("hashes", F.lit(0)).alias("edge"), F.col("depth").alias("edge_depth"), F.col("hashes").alias("edge_hashes"))
    found = found.drop("high").withColumn("edge", F.get("hashes", F.col("low"))).join(below, "edge", "left")
    same = F.expr("size(filter(zip_with(slice(hashes, low + 1, size(edge_hashes)), edge_hashes, (a, b) -> a <=> b), x -> x))")
    return found.withColumn("at", F.col("low") + F.when(F.col("edge_hashes").isNotNull(), same).otherwise(0)).drop("edge_hashes", "low")


def _split(edges: DataFrame, located: DataFrame) -> DataFrame:
    """All edges, cut at the depths where located paths leave or end within them."""
    cuts = located.where("at < edge_depth").groupBy("edge").agg(F.collect_set("at").alias("cuts"))
    marked = edges.withColumn("edge", F.get("hashes", F.lit(0))).join(cuts, "edge", "left")
    ends = F.expr("array_sort(array_distinct(concat(array(top, depth), coalesce(cuts, array()))))")
    pieces = marked.withColumn("ends", ends).select("*", F.expr("explode(transform(sequence(1, size(ends) - 1), i -> struct(ends[i - 1] AS a, ends[i] AS b))) AS piece"))
    return pieces.selectExpr(
        "piece.a AS top", "piece.b AS depth",
        "if(piece.a = top, parent, get(hashes, piece.a - top - 1)) AS parent",
        "if(piece.a = top, before, get(totals, piece.a - top - 1)) AS before",
        "slice(hashes, piece.a - top + 1, piece.b - piece.a) AS hashes", "slice(totals, piece.a - top + 1, piece.b - piece.a) AS totals",
    )


def compacted_edges(paths: DataFrame) -> DataFrame:
    """The compacted trie of distinct, non-empty ``paths`` (``path``, ``hashes``, ``totals``) as a table of edges."""
    pending = materialize(paths.select("path", "hashes", "totals", F.size("hashes").alias("length"), F.lit(0).alias("low")), "trie-pending")
    edges = paths.sparkSession.createDataFrame([], EDGE)
    longest = pending.agg(F.max("length")).first()[0]
    while longest:
        located = materialize(_locate(pending, edges, longest), "trie-located")
        leaving = located.where("at < length").withColumn("next", F.get("hashes", F.col("at")))
        chosen = leaving.groupBy("next").agg(F.min("path").alias("path")).select("path")
        new = leaving.join(chosen, "path", "left_semi").selectExpr(
            "at AS top", "length AS depth", "if(at = 0, X'', get(hashes, at - 1)) AS parent", "if(at = 0, 0L, get(totals, at - 1)) AS before",
            "slice(hashes, at + 1, length - at) AS hashes", "slice(totals, at + 1, length - at) AS totals",
        )
        edges = materialize(_split(edges, located).unionByName(new), "trie-edges")
        pending = materialize(leaving.join(chosen, "path", "left_anti").select("path", "hashes", "totals", "length", F.col("at").alias("low")), "trie-pending")
        longest = pending.agg(F.max("length")).first()[0]
    return edges


SUMS = {"n": F.sum, "leaves": F.sum, "weight": F.sum, "bytes": F.sum, "first": F.min}


def _sum_up(nodes: DataFrame) -> DataFrame:
    """Add to each node's ``SUMS`` those of all nodes below it; ``up`` is its parent, null at the top."""
    while nodes.where("up IS NOT NULL").take(1):
        given = nodes.where("up IS NOT NULL").groupBy(F.col("up").alias("node")).agg(*[f(c).alias(f"more_{c}") for c, f in SUMS.items()])
        further = nodes.select(F.col("node").alias("up"), F.col("up").alias("next"))
        added = [(F.least if f is F.min else lambda a, b: a + F.coalesce(b, F.lit(0)))(F.col(c), F.col(f"more_{c}")).alias(c) for c, f in SUMS.items()]
        nodes = materialize(nodes.join(given, "node", "left").join(further, "up", "left").select("node", F.col("next").alias("up"), *added), "trie-sums")
    return nodes


def _hash_lists(batches):
    """Rows come in order of path and ids; each path's texts are hashed as one, without holding them."""
    rows = chain.from_iterable(zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True) for b in batches)
    paths, hashes = [], []
    for path, pieces in groupby(rows, key=lambda row: row[0]):
        state = hashlib.sha256(next(pieces)[1].encode())
        for _, ids in pieces:
            state.update(b"," + ids.encode())
        paths.append(path)
        hashes.append(state.hexdigest())
        if len(paths) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.binary()), pa.array(hashes)], ["node", "ends_sha256"])
            paths, hashes = [], []
    yield pa.RecordBatch.from_arrays([pa.array(paths, pa.binary()), pa.array(hashes, pa.string())], ["node", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the prefix trie of conversations.

    ``turns`` has ``conv_id``, ``turn`` (their order, null first), ``role`` and ``text``; null role
    or text is empty.  ``conversations`` may name conversations without turns by ``conv_id``.

    Returns ``conv_id`` (the smallest conversation that starts with the node's turns), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves`` (childless
    nodes below it, itself included), ``saved_tokens`` (bytes of text that need not be read again when
    each node is read once: (conversations - 1) times the bytes of its last text, summed over
    the nodes below it and itself) and ``ends_sha256`` (of the sorted, comma-joined ids of
    conversations that end there).  Turns of a conversation with the same number are ordered by their
    digest, repeated ones stay; rows without ``conv_id`` are left out; other columns are ignored;
    without conversations there are no rows.  A conversation is held as one row of some 24 bytes a turn.
    """
    members = materialize(conversation_paths(turns, conversations), "conversation-paths")
    paths = materialize(members.groupBy("path").agg(F.count("*").alias("n"), F.min("conv_id").alias("first"), F.first("hashes").alias("hashes"), F.first("totals").alias("totals")), "distinct-paths")
    pieces = members.groupBy("path", F.floor(F.col("conv_id") / IDS_EACH).alias("piece")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    in_order = pieces.repartition("path").sortWithinPartitions("path", "piece").select("path", "ids")
    ends = materialize(in_order.mapInArrow(_hash_lists, "node binary, ends_sha256 string"), "trie-ends")

    edges = compacted_edges(paths.where("size(hashes) > 0")).withColumn("node", F.get("hashes", F.size("hashes") - 1))
    children = edges.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"))
    own = paths.select(F.col("path").alias("node"), "n", "first", (F.col("n") * F.coalesce(F.get("totals", F.size("totals") - 1), F.lit(0))).alias("weight"))
    edges = materialize(edges.join(children, "node", "left").withColumn("children", F.coalesce("children", F.lit(0))), "trie-edges")
    start = edges.join(own, "node", "left").select(
        "node", F.when(F.col("top") > 0, F.col("parent")).alias("up"),
        F.coalesce("n", F.lit(0)).alias("n"), (F.col("children") == 0).cast("long").alias("leaves"), F.coalesce("weight", F.lit(0)).alias("weight"),
        (F.get("totals", F.size("totals") - 1) - F.col("before")).alias("bytes"), "first",
    )
    sums = _sum_up(materialize(start, "trie-sums"))

    parents = sums.select(F.col("node").alias("parent"), F.col("first").alias("parent_first"))
    whole = edges.join(sums.drop("up"), "node").join(parents, "parent", "left").join(ends, "node", "left")
    at_top = whole.where("top = 0").agg(F.count("*").alias("children"), F.sum("n").alias("n"), F.min("first").alias("first"), F.sum("leaves").alias("leaves"), F.sum(F.col("weight") - F.col("bytes")).alias("saved"))
    without = own.where("node = X''").agg(F.sum("n").alias("own"), F.min("first").alias("own_first"))
    at_end = ends.where("node = X''").agg(F.max("ends_sha256").alias("own_ends"))
    top = {**at_top.first().asDict(), **without.first().asDict(), **at_end.first().asDict()}  # one row each
    n, first = (top["n"] or 0) + (top["own"] or 0), min((x for x in (top["first"], top["own_first"]) if x is not None), default=None)
    names = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
    root = [(first, 0, None, n, top["children"], top["leaves"] or 1, top["saved"] or 0, top["own_ends"] or NOTHING)] if n else []

    steps = whole.select("*", F.posexplode("totals").alias("i", "total"))
    earlier = F.when(F.col("i") == 0, F.col("before")).otherwise(F.get("totals", F.col("i") - 1))
    is_end, is_start = F.col("i") == F.size("totals") - 1, F.col("i") == 0
    nodes = steps.select(
        F.col("first").alias("conv_id"),
        (F.col("top") + F.col("i") + 1).cast("long").alias("depth"),
        F.when(~is_start, F.col("first")).when(F.col("top") == 0, F.lit(first).cast("long")).otherwise(F.col("parent_first")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"),
        F.when(is_end, F.col("children")).otherwise(1).cast("long").alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        (F.col("weight") - F.col("n") * earlier - F.col("bytes") + earlier - F.col("before")).alias("saved_tokens"),
        F.coalesce(F.when(is_end, F.col("ends_sha256")), F.lit(NOTHING)).alias("ends_sha256"),
    )
    return nodes.unionByName(turns.sparkSession.createDataFrame(root, names))
