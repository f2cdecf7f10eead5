"""SimHash fingerprints, the trie self-join and components against brute force."""

import random

import numpy as np
import pytest
import xxhash

from corpus_pipeline import drop_near_duplicates
from termweave.llm.components import connected_components
from termweave.llm.simhash import fingerprint, near_duplicates, near_links, trie_components


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        x, y = sorted((find(a), find(b)))
        root[y] = x
    return {n: find(n) for n in nodes}


def clustered(seed, size):
    """Fingerprints around a few centres, so that many are near each other and many are not."""
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(4)]
    return sorted({rng.choice(centres) ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(size)})


def near(prints):
    return [(a, b) for i, a in enumerate(prints) for b in prints[:i] if (a ^ b).bit_count() <= 3]


def test_fingerprint_counts_bits_over_half():
    assert fingerprint("") == fingerprint(" \n\t") == 0
    assert fingerprint("One TWO") == xxhash.xxh64_intdigest("one two", 42)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in ("a b c", "b c É", "c É d")]
    assert fingerprint("A b\x0bc\nÉ D") == sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > 3)


@pytest.mark.parametrize("seed", range(5))
def test_trie_join_finds_the_components_of_all_pairs(seed):
    prints = clustered(seed, 250)
    labels = trie_components(np.zeros(len(prints), np.int64), np.array(prints, np.uint64), 3)
    want = components(prints, near(prints))
    assert [prints[x] for x in labels] == [want[p] for p in prints]


def test_distributed_links_connect_hot_groups(spark):
    prints = clustered(9, 600)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    mask = (1 << 64) - 1
    assert components(prints, [(r.a & mask, r.b & mask) for r in links]) == components(prints, near(prints))


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (300, 200), (200, 300)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == components({n for e in edges for n in e}, edges)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_odd_documents(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(5, text, 1), (2, text, 1), (2, text, 1), (9, None, 1), (4, "", 1), (7, "other words here now", 1), (None, text, 1)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")).collect()
    assert sorted((str(r.doc_id), r.component_id) for r in got) == [("2", 2), ("2", 2), ("4", 4), ("5", 2), ("7", 7), ("9", 4), ("None", 2)]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_only_near_copies_are_dropped_when_ids_repeat(spark):
    """The ids are repeated on purpose."""
    a, b, c = (" ".join(f"{x}{i}" for i in range(200)) for x in "abc")
    rows = [(1, a), (2, b), (2, a), (2, c), (2, c), (3, b), (None, a)]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, a), (1, a), (2, b), (2, c)]
