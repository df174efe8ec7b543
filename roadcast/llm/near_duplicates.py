"""Near-duplicate documents by word shingles: similarity sketches, bands, exact checks.

1. Each text becomes its set of word shingles and a sketch of that set.  The sketch is
   filled in rounds: a round hashes every shingle to a coordinate and a value, and a
   coordinate keeps the smallest value of the first round that reached it.  Rounds go on
   until every coordinate is full; later rounds aim at one coordinate each, which
   guarantees that.  As in plain MinHash, two coordinates agree with a probability equal to the
   similarity, but a set costs a few rounds instead of one pass per coordinate.
2. Texts with the same set form a class.  Classes that agree on a band of coordinates
   are linked to the band's smallest class; the components of these links are clusters
   that hold every similar pair.
3. Within a cluster the full sets are compared exactly.  The links found form components.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.llm.components import connected_components
from roadcast.llm.word_encoder import text_groups
from roadcast.session import materialize

#: A pair at similarity 0.8 shares no band with a probability of about 1e-5.
BANDS, BAND_ROWS = 48, 7
#: Shingles that one comparison task holds per side; larger clusters are compared in blocks.
BLOCK_SHINGLES = 600_000
#: Documents that it holds per side.
BLOCK_DOCUMENTS = 2_000


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str, words_each: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of a text.

    Words stand between ASCII white space and A-Z count as a-z.  A text of fewer words is one
    shingle; a text without words has none.
    """
    words = text.encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(words_each, len(words))
    n = len(words) - width + 1
    out = np.full(n, width, np.uint64)
    for k in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    return np.unique(_mix(out))


def sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` coordinates of a non-empty set, all filled."""
    step = np.uint64(0x9E3779B97F4A7C15)
    result, full = np.zeros(size, np.uint64), np.zeros(size, bool)
    # Expected rounds until all coordinates are hit; the rounds of one pass are hashed together.
    at_once = min(size, int(size * (np.log(size) + 1.5) / len(shingles)) + 1)
    done = 0
    while done < size and not full.all():
        rounds = np.arange(done, min(size, done + at_once), dtype=np.uint64)
        mixed = _mix(shingles[None, :] + (rounds[:, None] + np.uint64(1)) * step)
        place = mixed % np.uint64(size)
        keys = np.sort(((place << np.uint64(50)) | ((rounds[:, None] - np.uint64(done)) << np.uint64(38)) | (mixed >> np.uint64(26))).ravel())
        places = (keys >> np.uint64(50)).astype(np.int64)
        first = np.flatnonzero(np.diff(places, prepend=-1))
        fresh = first[~full[places[first]]]
        result[places[fresh]] = keys[fresh] + np.uint64(done) * (np.uint64(1) << np.uint64(38))
        full[places[fresh]] = True
        done += at_once
    if not full.all():
        rest = np.flatnonzero(~full).astype(np.uint64)
        result[~full] = _mix(shingles[None, :] + (rest[:, None] + np.uint64(size + 1)) * step).min(axis=1)
    return result


def band_hashes(coordinates: np.ndarray, bands: int, rows: int) -> np.ndarray:
    table = coordinates.reshape(bands, rows)
    out = np.arange(1, bands + 1, dtype=np.uint64)
    for k in range(rows):
        out = _mix(out * np.uint64(0x9E3779B97F4A7C15) + table[:, k])
    return out.view(np.int64)


def _features(words_each: int, bands: int, rows: int):
    def features(batches):
        for batch in batches:
            for doc_ids, texts in text_groups(batch):
                sizes, keys, all_bands = [], [], []
                for text in texts:
                    shingles = shingle_set(text, words_each)
                    sizes.append(len(shingles))
                    keys.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                    all_bands.append(band_hashes(sketch(shingles, bands * rows), bands, rows) if len(shingles) else None)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(all_bands, pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_key", "bands"],
                )

    return features


def similar_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets whose similarity is at least ``percent`` per cent, directly or in steps.

    One set at a time is compared with all others.  One minus the similarity is a
    distance, so a set near an earlier one needs no comparison unless another component
    has sets close enough to that earlier one.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    component = np.arange(n)
    nearest, hub = np.full(n, 2.0), np.zeros(n, np.int64)  # distance to the closest compared set
    to_hub: dict[int, np.ndarray] = {}
    reach = 1 - percent / 100
    links, seen = [], np.zeros(codes.max() + 1, bool)
    for i in np.argsort(-sizes, kind="stable"):
        if nearest[i] < 2 and not (component[to_hub[hub[i]] <= nearest[i] + reach + 1e-6] != component[i]).any():
            continue
        mine = codes[starts[i] : starts[i] + sizes[i]]
        seen[mine] = True
        shared = np.add.reduceat(seen[codes], starts, dtype=np.int64)
        seen[mine] = False
        union = sizes + sizes[i] - shared
        distance = 1 - shared / union
        closer = distance < nearest
        nearest[closer], hub[closer] = distance[closer], i
        to_hub[i] = distance.astype(np.float32)
        for j in np.flatnonzero(100 * shared >= percent * union):
            if component[j] != component[i]:
                links.append((int(i), int(j)))
                component[component == component[j]] = component[i]
    return links


def _compare(words_each: int, percent: int):
    def compare(members: pd.DataFrame) -> pd.DataFrame:
        ids = members["doc_id"].to_numpy()
        links = similar_links([shingle_set(t, words_each) for t in members["text"]], percent)
        return pd.DataFrame([(ids[i], ids[j]) for i, j in links], columns=["a", "b"], dtype="int64")

    return compare


def near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80, bands: int = BANDS, band_rows: int = BAND_ROWS) -> DataFrame:
    """The near-duplicate group of each row of ``docs`` (``doc_id``, ``text``).

    Two texts are linked when the intersection of their shingle sets is at least
    ``percent`` per cent of the union.  Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` reachable over links, itself included) and
    ``kept`` (whether that is its own).  A null, empty or blank text is linked with nothing.
    Repeated rows return as often as they occur; rows without ``doc_id`` are left out;
    other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id IS NOT NULL")
    features = materialize(
        texts.mapInArrow(_features(words_each, bands, band_rows), "doc_id long, n_shingles long, set_key binary, bands array<long>"),
        "shingle-features",
    )
    classes = materialize(features.where("set_key IS NOT NULL").groupBy("set_key").agg(F.min("doc_id").alias("node")), "shingle-classes")
    in_bands = (
        features.where("set_key IS NOT NULL")
        .join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
        .select(F.col("doc_id").alias("a"), F.explode("bands").alias("band"))
    )
    shared = in_bands.groupBy("band").agg(F.min("a").alias("b"), F.max("a").alias("other")).where("b != other").drop("other")
    clusters = materialize(connected_components(in_bands.join(shared, "band").select("a", "b")), "clusters")

    sizes = features.select(F.col("doc_id").alias("node"), "n_shingles").join(clusters, "node")
    blocks = sizes.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_DOCUMENTS)).cast("int").alias("n_blocks")
    )
    placed = (
        clusters.join(blocks, "component")
        .withColumn("own", F.pmod(F.xxhash64("node"), "n_blocks").cast("int"))
        .select(F.col("node").alias("doc_id"), "component", "own", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other"))
        .select("doc_id", "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    links = (
        placed.join(texts, "doc_id")
        .groupBy("component", "low", "high")
        .applyInPandas(_compare(words_each, percent), "a long, b long")
    )
    groups = connected_components(links)
    classes = classes.join(groups, "node", "left").select("set_key", F.coalesce("component", "node").alias("component_id"))
    return (
        features.drop("bands")
        .join(classes, "set_key", "left")
        .withColumn("component_id", F.coalesce("component_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )
