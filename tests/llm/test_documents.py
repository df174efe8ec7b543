import hashlib
import os
import random
import re

import numpy as np
from pyspark.sql import functions as F

from roadcast.llm import exact_dedup, license_scan, near_duplicates, neighbour_search, toxicity, warc
from roadcast.llm.components import connected_components

from .conftest import ODD_TEXTS


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_exact_duplicates(odd_docs, no_docs):
    texts = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in ODD_TEXTS]
    want = []
    for i, t in texts:
        same = [j for j, u in texts if u == t]
        want.append((i, min(same), len(same), i == min(same), hashlib.sha256(t.encode()).hexdigest()))
    assert rows(exact_dedup.exact_duplicates(odd_docs)) == sorted(want, key=str)
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_filter_holds_inserts_deletes_and_overflows():
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    bucket = exact_dedup.DigestBucket(None, 10)  # far too small: it must be rebuilt
    assert all([bucket.insert(d, i, 1) for i, d in enumerate(digests)])
    assert not bucket.insert(digests[5], 2, 3) and bucket.content[digests[5]] == [2, 4]
    assert bucket.delete(digests[7]) and not bucket.delete(digests[7])
    again = exact_dedup.DigestBucket(bucket.row(0))
    assert all(d in again.filter for d in digests if d != digests[7]) and again.content == bucket.content


def test_index_takes_later_inserts_and_deletes(shipped, odd_docs):
    digests = exact_dedup.text_digests(odd_docs)
    index = exact_dedup.insert_digests(digests.where("doc_id < 6"), n_buckets=3)
    index = exact_dedup.insert_digests(digests.where("doc_id >= 6"), index, n_buckets=3)
    live = rows(exact_dedup.live_digests(index))
    assert live == rows(exact_dedup.live_digests(exact_dedup.insert_digests(digests)))
    left = exact_dedup.live_digests(exact_dedup.delete_digests(index, digests.where("doc_id = 1"), 3))
    assert left.count() == len(live) - 1 and left.where("keep_id = 1").count() == 0


def test_index_finds_copies_from_other_partitions(shipped, monkeypatch):
    copies = shipped.sparkContext.accumulator(0)

    class Watched(exact_dedup.DigestBucket):
        def insert(self, digest, keep_id, size):
            new = super().insert(digest, keep_id, size)
            copies.add(not new)
            return new

    monkeypatch.setattr(exact_dedup, "DigestBucket", Watched)
    large = 2**62 + 1
    docs = shipped.range(0, 40, 1, 4).selectExpr(f"IF(id % 10 = 3, NULL, id + {large}) AS doc_id", "CAST(id % 10 AS string) AS text")
    live = exact_dedup.live_digests(exact_dedup.insert_digests(exact_dedup.text_digests(docs), n_buckets=2)).collect()
    assert sorted((r.keep_id - large, r.group_size) for r in live) == [(i, 4) for i in range(10) if i != 3]
    assert copies.value == 27  # nine texts, each in four partitions


def test_ids_missing_in_one_partition_still_count(shipped):
    docs = shipped.range(0, 4, 1, 4).selectExpr("IF(id < 3, NULL, id) AS doc_id", "'same' AS text")
    assert {tuple(r)[1:3] for r in exact_dedup.exact_duplicates(docs).collect()} == {(3, 4)}


def test_components(shipped):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(1000, 1040)] + [(7, 7)]
    group = {x: x for pair in links for x in pair}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    linked = {x for a, b in links if a != b for x in (a, b)}
    got = connected_components(shipped.createDataFrame(links, "a long, b long"))
    assert rows(got) == sorted(((x, group[x]) for x in linked), key=str)


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(0)
    for n in (1, 3, 40, 5000):
        a = rng.integers(0, 2**63, n, dtype=np.uint64)
        b = np.concatenate([a[: max(1, n // 2)], rng.integers(0, 2**63, n, dtype=np.uint64)])
        x, y = (near_duplicates.sketch(np.unique(s), 336) for s in (a, b))
        assert (x != 0).all() and len(x) == 336
        assert abs((x == y).mean() - len(np.intersect1d(a, b)) / len(np.union1d(a, b))) < 0.15


def brute_groups(texts, k):
    sets = {}
    for i, t in texts:
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[j : j + k]) for j in range(max(1, len(w) - k + 1))} if w else set()
    group = {i: i for i in sets}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    for _ in group:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    return [(i, len(sets[i]), group[i], group[i] == i) for i, _ in texts]


def test_near_duplicates(shipped, odd_docs, no_docs, monkeypatch):
    rng = random.Random(2)
    base = [f"t{rng.randrange(500)}" for _ in range(200)]
    texts = list(dict(ODD_TEXTS[:9]).items())
    for i in range(100, 160):  # made-up copies that drift away from the first
        texts.append((i, " ".join(base)))
        base[rng.randrange(200)] = f"new{i}"
    want = sorted(brute_groups(texts, 2), key=str)
    docs = shipped.createDataFrame(texts, "doc_id long, text string")
    assert rows(near_duplicates.near_duplicates(docs, words_each=2)) == want
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 7)  # compared in blocks
    assert rows(near_duplicates.near_duplicates(docs, words_each=2)) == want
    assert near_duplicates.near_duplicates(odd_docs).count() == len(ODD_TEXTS)
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_licenses(shipped, odd_docs, no_docs):
    notice = next(iter(license_scan.NOTICES))
    texts = [
        (1, "Released under the MIT License; under the mit license."),
        (2, "cc-by-nc CC BY NC, Apache License, Version 2.0"),
        (3, "K under the mİt license"),
        (4, "x " + notice.upper().replace("FREE OF CHARGE", "free, dear reader, of charge") + " y"),
        (5, "under the mit"),
        (6, None),
    ]
    got = {r[0]: tuple(r)[1:7] for r in license_scan.scan_licenses(shipped.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got[1] == (9, 2, 1, 5, "mit", "mit")
    assert got[2] == (11, 3, 0, 6, "apache-2,cc-by-nc", "apache-2,cc-by-nc")
    assert got[3][1:] == got[5][1:] == got[6][1:] == (0, None, None, "", "")
    assert got[4][1:] == (0, None, None, "", "mit") and got[6][0] == 0
    assert license_scan.scan_licenses(odd_docs).count() == len(ODD_TEXTS)
    assert license_scan.scan_licenses(no_docs).count() == 0


def license_labels(spark, texts):
    """Labels and score of each text."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return [(r.labels, r.score) for r in license_scan.scan_licenses(docs).orderBy("doc_id").collect()]


def test_short_license_notices_stand_in_full(shipped):
    texts = [
        "Text. This work is licensed under the GNU General Public License, version 3.",
        "Released under the GNU General Public License.",
        "Licensed under the GNU General Public Radio License.",
        "Licensed under the GNU General. The GNU General Public License",
    ]
    assert license_labels(shipped, texts) == [("gpl", 1.0), ("gpl", 1.0), ("", 0.0), ("", 0.0)]


def test_similar_license_notices_are_told_apart(shipped):
    gnu = "This {} is free software: you can redistribute it and/or modify it under the terms of the {} as published by"
    commons = "This work is licensed under a Creative Commons {} 4.0 International License."
    want = {
        commons.format("Attribution"): "cc-by",
        "Text licensed under a Creative Commons Attribution 3.0 license": "cc-by",
        commons.format("Attribution-ShareAlike"): "cc-by-sa",
        commons.format("Attribution-Share Alike"): "cc-by-sa",
        commons.format("Attribution-NoDerivatives"): "cc-by-nd",
        commons.format("Attribution-NonCommercial"): "cc-by-nc",
        commons.format("Attribution-Non-Commercial-ShareAlike"): "cc-by-nc-sa",
        commons.format("Attribution-NonCommercial-NoDerivs"): "cc-by-nc-nd",
        commons.format("Attribution") + " " + commons.format("Attribution-ShareAlike"): "cc-by,cc-by-sa",
        gnu.format("program", "GNU General Public License"): "gpl",
        gnu.format("program", "GNU GPL"): "gpl",
        gnu.format("library", "GNU Lesser General Public License"): "lgpl",
        gnu.format("program", "GNU Lesser General Public License"): "lgpl",
        gnu.format("library", "GNU Library General Public License"): "lgpl",
        gnu.format("program", "GNU Affero General Public License"): "agpl",
        gnu.format("program", "Artistic License"): "",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software, to use": "",
        'Licensed under the Educational Community License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.': "",
    }
    assert dict(zip(want, [labels for labels, _ in license_labels(shipped, list(want))], strict=True)) == want


def test_each_license_notice_has_its_own_label(shipped):
    notices = license_scan.NOTICES
    assert license_labels(shipped, list(notices)) == [(label, 1.0) for label in notices.values()]


def test_archives(shipped, scratch):
    # Made-up pages.
    pages = [(1, "http://a/ b\r\n", "same"), (2, None, "same"), (3, "u", None), (4, "v", ""), (5, "w", "é\r\n\r\nWARC/1.1" * 9), (6, "z", "x" * 2_500_000)]
    table = shipped.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archives(table, scratch + "/warc")
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_archives(index).collect()}
    for i, _, html in pages:
        payload = (html or "").encode()
        other = {1: 2, 3: 4}.get(i)
        assert got[i] == (len(payload), warc.payload_digest(payload), "revisit" if other else "response", other)
    place = index.where("page_id = 5").first()
    assert warc.read_payload(place.file, place.frame, place.offset) == pages[4][2].encode()
    assert warc.read_archives(warc.write_archives(table.limit(0), scratch + "/none")).count() == 0


def test_neighbours(shipped):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(8, 16))
    vectors = centres[rng.integers(0, 8, 3000)] + 0.5 * rng.normal(size=(3000, 16))
    vectors[100:400] = vectors[100]  # many equal vectors
    data = [(i, v) for i, v in enumerate(vectors.tolist())]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, [1.0])]
    table = shipped.createDataFrame(data + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbour_search.nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert set(got) == set(range(0, 3000, 20))
    hits = 0
    for q, found in got.items():
        exact = (vectors * vectors[q]).sum(axis=1)
        exact[q] = -np.inf
        best = np.lexsort((np.arange(3000), -exact))[:20]
        hits += len({i for i, _ in found} & set(best.tolist()))
        assert len(found) == 20 and np.allclose([s for _, s in found], exact[[i for i, _ in found]])
    assert hits >= 0.9 * 20 * len(got)
    assert neighbour_search.nearest_neighbours(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert neighbour_search.nearest_neighbours(table.where("vec_id < 5"), F.col("vec_id") == 0).count() == 4


def test_one_short_vector_leaves_the_others(shipped):
    ids = shipped.range(50).withColumnRenamed("id", "vec_id")
    first = ids.orderBy(F.xxhash64("vec_id")).first().vec_id  # the first row of the sample
    data = [(i, [1.0] if i == first else [1.0, float(i)]) for i in range(50)]
    found = neighbour_search.nearest_neighbours(shipped.createDataFrame(data, "vec_id long, embedding array<double>"), F.lit(True), k=3)
    assert {r.query_id for r in found.collect()} == set(range(50)) - {first}


def test_toxicity_on_held_out_labels(shipped, odd_docs, small_dir):
    folder = os.path.join(os.path.dirname(small_dir), "sf0.1")
    docs, labels = (shipped.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    model = toxicity.fit_toxicity(docs, labels.where("doc_id % 5 != 0"))
    judged = docs.join(labels.where("doc_id % 5 = 0").select("doc_id", "toxic"), "doc_id")
    counts = {tuple(r)[:2]: r[2] for r in judged.groupBy("toxic", toxicity.toxicity_score(F.col("text"), model) >= 0.5).count().collect()}
    assert counts[1, True] >= 0.9 * (counts[1, True] + counts.get((1, False), 0))
    assert counts.get((0, True), 0) <= 0.02 * counts[0, False]
    assert odd_docs.select(toxicity.toxicity_score(F.col("text"), model).alias("s")).where("s BETWEEN 0 AND 1").count() == len(ODD_TEXTS)
    none = toxicity.fit_toxicity(docs, labels.limit(0))
    assert none.score(None) == none.score("text") < 0.5
