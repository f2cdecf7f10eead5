"""Centroid clustering, importance resampling and Merkle fingerprints against brute force."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from termweave.llm import queries
from termweave.llm.clustering import SimplexProjection, cluster_vectors, nearest, squared_distances
from termweave.llm.merkle import MerkleTree, edited_fingerprints, half_replaced
from termweave.llm.radix import radix_ranked
from termweave.llm.resampling import resample


def brute_force_clusters(vectors, k, rounds):
    kept = sorted(vectors, key=lambda r: (sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(x) for _, x in kept[:k]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(x, c, strict=True)), i) for i, c in enumerate(centroids)) for _, x in vectors]

    for _ in range(rounds):
        found = assign()
        for i in range(len(centroids)):
            own = [x for (_, x), (_, c) in zip(vectors, found, strict=True) if c == i]
            if own:
                centroids[i] = [sum(column) // len(own) for column in zip(*own, strict=True)]
    return [(v, c, d) for (v, _), (d, c) in zip(vectors, assign(), strict=True)], centroids


@pytest.mark.parametrize("seed", range(3))
def test_clusters_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = [(i, [rng.randint(-5, 5) + 9 * (i % 3) for _ in range(6)]) for i in range(200)] + [(3, [0] * 6), (3, [0] * 6)]
    odd = [(900, None), (901, [1, 2]), (902, [None] * 6), (903, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>").withColumn("cluster", F.lit("kept out"))
    found = cluster_vectors(table, 6, clusters=7, rounds=3)
    want, centroids = brute_force_clusters(rows, 7, 3)
    assert sorted(map(tuple, found.assigned.collect())) == sorted(want)
    assert found.centroids == centroids
    assert cluster_vectors(table.limit(0), 6).assigned.count() == 0


def test_equal_vectors_form_one_cluster(spark):
    table = spark.createDataFrame([(i, [4, -4]) for i in range(30)], "vec_id long, vector array<long>")
    assert {(r.cluster, r.distance) for r in cluster_vectors(table, 2).assigned.collect()} == {(0, 0)}


def test_simplex_bounds_save_distances_and_lose_none():
    rng = np.random.default_rng(4)
    centers = rng.integers(-40, 40, (16, 64))
    vectors = np.repeat(centers, 50, axis=0) + rng.integers(-4, 5, (800, 64))
    simplex = SimplexProjection(np.vstack((centers, centers[:2], centers[:1] * 2 - centers[1:2])))
    assert len(simplex.pivots) == 16
    cluster, distance, compared = nearest(vectors, simplex.project(vectors), centers + 1, simplex.project(centers + 1))
    exact = squared_distances(vectors, centers + 1)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert compared < exact.size / 8


def test_embedding_clusters_query(spark, data_root):
    tables = f"{data_root}/sf0.001"
    rows = [(r.vec_id, [math.floor(64 * x) for x in r.embedding]) for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    want, centroids = brute_force_clusters(rows, 16, 3)
    got = queries.embedding_clusters(spark, tables).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == sorted(want)
    per_cluster = Counter()
    for _, c, d in want:
        per_cluster[c] += d
    assert all((r.cluster_inertia, r.inertia) == (per_cluster[r.cluster], sum(per_cluster.values())) for r in got)
    assert all(r.centroid_sha256 == sha256(",".join(map(str, centroids[r.cluster])).encode()).hexdigest() for r in got)


@pytest.mark.parametrize("keys", [lambda r: (r.randint(-3, 3), r.randint(0, 9)), lambda r: (r.choice([-(1 << 63), (1 << 63) - 1, 0, -1]), r.randint(0, 1 << 40)), lambda r: (7, 7)])
def test_radix_ranks(spark, keys):
    rng = random.Random(1)
    rows = [(*keys(rng), i) for i in range(3000)]
    got = sorted((r["rank"], r.a, r.b) for r in radix_ranked(spark.createDataFrame(rows, "a long, b long, n long"), ["a", "b"]).collect())
    assert [r[0] for r in got] == list(range(1, 3001))
    assert [r[1:] for r in got] == sorted(r[:2] for r in rows)
    assert radix_ranked(spark.createDataFrame([], "a long, b long"), ["a", "b"]).count() == 0


def brute_force_resampling(documents, target):
    def buckets(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
        return len(words), [crc32(r.encode()) % 10_000 for r in runs]

    source, wanted = (Counter(b for t in texts for b in buckets(t)[1]) for texts in ([t for _, t in documents], target))
    all_source, all_wanted = sum(source.values()), sum(wanted.values())
    out, able = {}, []
    for key, text in documents:
        n, own = buckets(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (all_source + 10_000) / ((source[b] + 1) * (all_wanted + 10_000)))) for b in own]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha256(f"7:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[key] = [key, len(own), weight, score, None]
        if n >= 20:
            able.append((-score, key))
    for rank, (_, key) in enumerate(sorted(able)[: 25 * len(able) // 100], 1):
        out[key][4] = rank
    return sorted(map(tuple, out.values()))


def test_resampling_query(spark, data_root):
    tables = f"{data_root}/sf0.01"
    documents = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    target = [r.text for r in spark.read.parquet(f"{tables}/benchmark.parquet").collect()]
    assert sorted(map(tuple, queries.resampled_documents(spark, tables).collect())) == brute_force_resampling(documents, target)


def test_resampling_odd_rows(spark):
    long = "Été 12 word " * 30_000
    rows = [(1, None), (2, ""), (3, "?! \n"), (4, long), (4, long), (None, long), (None, None), (-5, "a b " * 10)]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("weight", F.lit("kept out"))
    target = spark.createDataFrame([("word",), (None,)], "text string")
    got = resample(table, target, percent=100).collect()
    assert len(got) == len(rows) and sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3, 4]
    assert {r.weight for r in got if not r.n_features} == {0}
    assert resample(table.limit(0), target).count() == 0 and resample(table, target.limit(0)).count() == len(rows)


TEXTS = ["", "One. Two? Three!", "no end", "Line.\nLine.\n\nLast line. ", "x" * 2000, "word " * 30_000, "é🎉. " * 9]


def test_tree_covers_the_whole_text():
    seen = {}
    for text in [*TEXTS, *(t + "\n" for t in TEXTS), *(t + " " for t in TEXTS), "Line.\nLine.\nLast line. "]:
        tree = MerkleTree.of(text)
        assert MerkleTree.parse(str(tree)) == tree
        assert seen.setdefault(str(tree), text) == text


@pytest.mark.parametrize("seed", range(20))
def test_edits_are_the_sentences_the_other_text_lacks(seed):
    rng = random.Random(seed)
    lines = [[f"s{rng.randint(0, 60)}. " for _ in range(rng.randint(1, 6))] for _ in range(40)]
    changed = [list(line) for line in lines]
    for _ in range(rng.randint(1, 4)):
        changed[rng.randrange(40)] = [f"new{rng.randint(0, 9)}. "]
    a, b = ("\n".join("".join(line) for line in text) for text in (lines, changed))

    def cut(text):
        return Counter(s for p in text.splitlines(keepends=True) for s in re.findall(r"[^.]+\.\s*", p))

    one, two = MerkleTree.of(a), MerkleTree.of(b)
    assert len(two.edits(one)) == (cut(b) - cut(a)).total() and len(one.edits(two)) == (cut(a) - cut(b)).total()
    common = (cut(a) & cut(b)).total()
    assert one.likeness(two) == two.likeness(one) == 2 * common / (cut(a).total() + cut(b).total())


def test_an_edit_is_located():
    lines = [f"Line {i} says this. And line {i} says that." for i in range(50)]
    before = MerkleTree.of("\n".join(lines))
    lines[31] = "Line 31 says this. And something new."
    assert MerkleTree.of("\n".join(lines)).edits(before) == [(31, 1)]


@pytest.mark.parametrize("count", [1, 2, 7, 60])
def test_documents_are_compared_with_their_successors(spark, count):
    texts = [(3 * i - 9, TEXTS[i % 7] or None) for i in range(count)]
    rows = spark.createDataFrame(texts, "doc_id long, text string").withColumn("range", F.lit("kept out")).repartition(5)
    got = {r.doc_id: r for r in edited_fingerprints(rows).collect()}
    assert len(got) == count
    for i, (key, text) in enumerate(texts):
        own, following = text or "", texts[(i + 1) % count][1] or ""
        edited = half_replaced(own, following)
        tree, r = MerkleTree.of(own), got[key]
        assert (r.n_chars, r.edited_sha256) == (len(own), sha256(edited.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (str(tree), str(MerkleTree.of(edited)))
        assert (r.near_edited, r.near_next) == (tree.likeness(MerkleTree.of(edited)), tree.likeness(MerkleTree.of(following)))


def test_repeated_and_missing_keys_keep_their_rows(spark):
    rows = [(1, "a. b."), (1, "a. b."), (1, "c."), (None, None), (None, "d."), (2, "e.")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_chars) for r in edited_fingerprints(table).collect()) == [(0, 0), (0, 2), (1, 2), (1, 5), (1, 5), (2, 2)]
    assert edited_fingerprints(table.limit(0)).count() == 0


def test_fingerprints_query(spark, data_root):
    got = queries.document_fingerprints(spark, f"{data_root}/sf0.001").agg(F.count("*"), F.avg("near_edited"), F.avg("near_next")).first()
    assert got[0] == 200 and got[1] > 0.4 > 0.1 > got[2]
