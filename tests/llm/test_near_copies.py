"""SimHash groups and connected components against all pairs."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from rillet.llm import simhash
from rillet.llm.components import connected_components


def brute_fingerprint(text: str) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(pairs, nodes):
    """The smallest node that each reaches."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_groups_match_all_pairs(docs, rows):
    prints = {r[0]: brute_fingerprint(r[1]) for r in rows if r[0] is not None}
    pairs = [(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3]
    least = groups(pairs, prints)
    found = simhash.near_duplicates(docs).where("doc_id is not null").collect()
    assert len(found) == len(rows) - 1
    for row in found:
        assert row["fingerprint"] % 2**64 == prints[row["doc_id"]]
        assert row["component_id"] == least[row["doc_id"]]


def test_links_inside_a_dense_cloud(spark, monkeypatch):
    rng = random.Random(5)
    bits = {rng.getrandbits(64) for _ in range(200)}
    for centre in list(bits)[:3]:
        bits |= {centre ^ sum(1 << b for b in rng.sample(range(64), 3)) for _ in range(60)}
    bits = sorted(bits)
    table = spark.createDataFrame([(int(np.uint64(b).view(np.int64)),) for b in bits], "fingerprint long")
    want = groups([(a, b) for a in bits for b in bits if (a ^ b).bit_count() <= 3], bits)
    for most in (4096, 16):  # whole buckets, and buckets cut into parts
        monkeypatch.setattr(simhash, "BUCKET_ROWS", most)
        edges = [(r["a"] % 2**64, r["b"] % 2**64) for r in simhash.links(table).collect()]
        assert groups(edges, bits) == want


def test_keep_first_leaves_one_of_each_group(docs, no_docs):
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert 1 in ids and 2 not in ids and 3 not in ids and None in ids and 12 in ids
    assert simhash.keep_first(no_docs).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(200, 200)]
    table = spark.createDataFrame(edges, "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(table).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 160)}}
