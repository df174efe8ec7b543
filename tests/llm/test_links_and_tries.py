"""SimHash groups, hard negatives and the conversation trie against brute force."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from roadcast.llm import hard_negatives as hn
from roadcast.llm import prefix_trie, simhash
from tests.llm.conftest import ODD_TEXTS


def plain_fingerprint(text, width):
    words = [w for w in (text or "").encode().lower().split() if w]
    if not words:
        return 0
    width = min(width, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + width]), 42) for i in range(len(words) - width + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids, linked):
    """Smallest reachable id of each id, by repeated passes."""
    smallest = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def test_every_pair_within_two_bits_shares_a_key():
    rng = np.random.default_rng(5)
    prints = rng.integers(-(2**63), 2**63, 400, dtype=np.int64)
    keys = simhash.golay_keys(prints)
    assert {len(k) for k in keys} <= {3, 8, 13, 18}
    for _ in range(4):
        flips = np.array([sum(1 << int(b) for b in set(rng.integers(0, 64, 2))) for _ in prints], np.uint64).view(np.int64)
        assert all(set(a.tolist()) & set(b.tolist()) for a, b in zip(keys, simhash.golay_keys(prints ^ flips), strict=True))


def test_simhash_groups_of_odd_texts(odd_docs, no_docs):
    prints = {i: plain_fingerprint(t, 3) for i, t in ODD_TEXTS}
    want = groups(prints, [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2])
    rows = [tuple(r) for r in simhash.simhash_duplicates(odd_docs).collect()]
    assert sorted(rows) == sorted((i, f"{prints[i]:016x}", want[i]) for i, _ in ODD_TEXTS)
    assert simhash.simhash_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("most_compared", [64, 3])
def test_fingerprint_links_connect_the_same_groups(shipped, most_compared):
    rng = random.Random(3)
    prints = {0, -1}
    for _ in range(40):  # chains of near fingerprints, some of them around a common one
        seed = last = rng.getrandbits(64) - 2**63
        for _ in range(rng.randrange(12)):
            near = (seed if rng.random() < 0.5 else last) ^ (1 << rng.randrange(63)) ^ (rng.randrange(2) << rng.randrange(63))
            prints.add(near)
            last = near
    pairs = [(a, b) for a in prints for b in prints if a < b and ((a ^ b) % 2**64).bit_count() <= 2]
    table = shipped.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = [tuple(r) for r in simhash.fingerprint_links(table, most_compared).collect()]
    assert all(((a ^ b) % 2**64).bit_count() <= 2 for a, b in links)
    assert groups(prints, links) == groups(prints, pairs)


@pytest.mark.parametrize("largest", [3, 200, 30_000, 2**24])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(largest)
    a, b = rng.integers(-largest, largest + 1, (7, 16)), rng.integers(-largest, largest + 1, (11, 16))
    assert (hn.packed_products(a, b) == a @ b.T).all()


def plain_negatives(rows, is_anchor, mining):
    score = lambda a, b: sum(x * y for x, y in zip(rows[a][1], rows[b][1], strict=True))
    out = []
    for a in filter(is_anchor, rows):
        ranked = sorted((-score(a, i), i) for i in rows if i != a)
        for p, positive in [(-s, i) for s, i in ranked if rows[i][0] == rows[a][0]][: mining.positives]:
            fit = [(-s, i) for s, i in ranked if rows[i][0] != rows[a][0] and mining.least_percent * p <= -100 * s <= mining.most_percent * p]
            out += [(a, positive, r, i, p, s) for r, (s, i) in enumerate(fit[: mining.negatives], 1)]
    return sorted(out)


def test_hard_negatives(shipped, monkeypatch):
    rng = random.Random(1)
    vectors = [(i, [round(rng.uniform(-0.5, 1), 1) for _ in range(4)], rng.randrange(3)) for i in range(150)]
    vectors += [(200 + i, vectors[0][1], i % 2) for i in range(8)]  # ties
    kept = {i: (label, [int(np.floor(256 * x)) for x in v]) for i, v, label in vectors}
    odd = [(300, None, 1), (305, [1.0, None, 0.0, 0.0], 1), (310, [float("nan")] * 4, 1), (315, [float("inf")] * 4, 0), (320, [0.1] * 4, None), (325, [0.5] * 3, 1), (None, [0.1] * 4, 1), vectors[7]]
    table = shipped.createDataFrame([(*r, r[0], "x") for r in vectors + odd], "vec_id long, embedding array<double>, label int, row_block long, positives string")
    monkeypatch.setattr(hn, "BLOCK_ROWS", 40)
    monkeypatch.setattr(hn, "BLOCK_ANCHORS", 9)
    got = hn.hard_negatives(table, "vec_id % 5 = 0")
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = plain_negatives(kept, lambda i: i % 5 == 0, hn.Mining())
    assert sorted(tuple(r) for r in got.collect()) == want and len(want) > 100
    assert hn.hard_negatives(table.limit(0), "vec_id % 5 = 0").count() == 0


def plain_trie(conversations):
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    out = []
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        inner = {x[:-1] for x in members if x}
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(x) == len(node) + 1 for x in below),
                    sum(x not in inner for x in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def test_conversation_trie(shipped):
    rng = random.Random(2)
    # Made-up turns: few different ones, so that conversations share beginnings of many lengths.
    talks = {}
    for c in range(120):
        base = talks[rng.choice(list(talks))] if talks and rng.random() < 0.7 else []
        talks[c] = base[: rng.randrange(len(base) + 1)] + [(rng.choice(["user", "bot"]), rng.choice(["", "é", "ab", "long" * 9])) for _ in range(rng.choice([0, 1, 2, 9, 33]))]
    talks |= {c: talks[5] for c in range(9000, 9010)}
    rows = [(c, i if i else None, *[x or None for x in turn], 0, "x") for c, turns in talks.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    table = shipped.createDataFrame(rows + [(None, 1, "user", "x", 0, "x")], "conv_id long, turn long, role string, text string, path long, node string")
    ids = shipped.createDataFrame([(c,) for c in talks], "conv_id long")
    got = prefix_trie.conversation_trie(table, ids)
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_trie(talks)
    assert prefix_trie.conversation_trie(table.limit(0)).count() == 0
    alone = prefix_trie.conversation_trie(table.limit(0), ids.where("conv_id < 3")).collect()
    assert [tuple(r) for r in alone] == plain_trie({0: [], 1: [], 2: []})
