"""Exact top-k search, piece segmentations and chat formatting against brute force and round trips."""

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from termweave.llm.chat import conversation_digests, format_conversations, parse_turns
from termweave.llm.pieces import BYTE_PENALTY, ID_TYPE, PieceEncoder, PieceTable, decode_pieces, encode_pieces, share_pieces
from termweave.llm.tokens import default_tokenizer
from termweave.llm.topk import block_top_k, top_k, whole_components


@pytest.mark.parametrize("seed", range(20))
def test_threshold_algorithm_equals_all_scores(seed):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-3, 4, (rng.integers(1, 300), 5))
    ids = rng.permutation(len(vectors))
    got = block_top_k(ids, vectors, ids[:9], vectors[:9], 10)
    want = []
    for i in range(min(9, len(ids))):
        scores = sorted((-int(vectors[j] @ vectors[i]), int(ids[j])) for j in range(len(ids)) if j != i)
        want += [(int(ids[i]), v, -s) for s, v in scores[:10]]
    assert sorted(got) == sorted(want)


def test_top_k_with_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5]), (1, [1.0, 0.5]), (2, None), (3, [None, 1.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [-0.0001, 2.0]), (None, [1.0, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select("vec_id", whole_components("embedding").alias("vector"))
    got = top_k(vectors, vectors.where("vec_id = 0"), 5).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 1024**2 + 512**2), (0, 2, 6, -1024 + 512 * 2048)]
    assert top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_vectors_of_other_lengths_are_not_compared(spark):
    rows = [(0, [1, 2]), (1, [3, 4]), (2, [1, 2, 3]), (3, [0, 0, 1]), (4, []), (5, [5])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {(r.query_id, r.vec_id): r.score for r in top_k(vectors, vectors, 5).collect()}
    assert got == {(0, 1): 11, (1, 0): 11, (2, 3): 3, (3, 2): 3}


def test_repeated_query_rows_ask_once(spark):
    vectors = spark.createDataFrame([(i, [i, 1]) for i in range(8)] + [(7, [7, 1])], "vec_id long, vector array<long>")
    queries = vectors.where("vec_id = 1")
    got = top_k(vectors, queries.unionByName(queries), 4).orderBy("rank").collect()
    assert [(r["rank"], r.vec_id, r.score) for r in got] == [(1, 7, 8), (2, 7, 8), (3, 6, 7), (4, 5, 6)]


def test_segmentations_are_the_best_of_all():
    pieces = PieceTable.load(default_tokenizer("piece_bpe_32k.model"))
    encoder, rng = PieceEncoder(pieces, 4), random.Random(3)
    unknown = min(pieces.scores.values()) - BYTE_PENALTY

    def every(text):
        if not text:
            return [(0.0, ())]
        heads = [(pieces.scores[text[:n]], (pieces.ids[text[:n]],), n) for n in range(1, len(text) + 1) if text[:n] in pieces.ids]
        if text[0] not in pieces.ids:
            raw = text[0].encode()
            heads.append((unknown * len(raw), tuple(pieces.byte_ids[b] for b in raw), 1))
        return [(s + more, ids + rest) for s, ids, n in heads for more, rest in every(text[n:])]

    for _ in range(150):
        text = "".join(rng.choice(["the", "a", "in", "er", " ", "  ", ".", "\n", "▁", "é", "²", "x2", "漢", "🎉"]) for _ in range(rng.randint(0, 5)))[:10]
        got = [(s, tuple(np.frombuffer(i, ID_TYPE).tolist())) for s, i in encoder.encode(text)]
        paths = every(" " + text)
        assert [s for s, _ in got] == pytest.approx(sorted((s for s, _ in paths), reverse=True)[:4])
        assert len(set(got)) == len(got) and {i for _, i in got} <= {i for _, i in paths}


def test_unbroken_text_takes_time_in_proportion():
    encoder, took = PieceEncoder(PieceTable.load(default_tokenizer("piece_bpe_32k.model")), 3), []
    for size in (100_000, 1_000_000):
        begin = time.process_time()
        found = encoder.encode("abcdefghij" * (size // 10))
        took.append(time.process_time() - begin)
        assert len({ids for _, ids in found}) == 3
    assert took[1] < 25 * took[0]


def test_pieces_decode_to_the_same_text(spark):
    texts = ["", None, " a  b\n\n▁ ", "漢字🎉\x00", "word " * 20_000, "twice", "twice"]
    pieces = share_pieces(spark, default_tokenizer("piece_bpe_32k.model"))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("score", F.lit("kept out"))
    got = encode_pieces(rows, pieces).select("doc_id", "rank", decode_pieces("ids", pieces).alias("text")).collect()
    assert all(r.text == (texts[r.doc_id] or "") for r in got) and {r.doc_id for r in got if r["rank"] == 1} == set(range(7))
    assert encode_pieces(rows.limit(0), pieces).count() == 0


def test_conversations_read_back_whatever_they_say(spark):
    """The turns are made up to look like the template's own marks and escapes."""
    marks = ["</s>", "[INST]", "[/INST]", "[\\INST]", "<\\\\/s>", "<", "[", "\\", " ok ", "\n", "é🎉", ""]
    rng = random.Random(5)
    rows = [(c, t, rng.choice(["user", "assistant", "[/INST]"]), "".join(rng.choices(marks, k=6))) for c in range(60) for t in range(4)]
    rows += [(100, None, None, None), (100, 1, "assistant", "same"), (100, 1, "assistant", "same"), (None, 0, "user", "x" * 200_000)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = format_conversations(table)
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select("conv_id", parse_turns(F.col("formatted")).alias("turns")).collect()}
    want: dict = {}
    for c, _, role, text in sorted(rows, key=lambda r: (str(r[0]), -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        want.setdefault(c, []).append((role or "", text or ""))
    assert got == want
    loss = {r.conv_id: r.loss_chars for r in conversation_digests(formatted).collect()}
    assert loss == {c: sum(len(t) for r, t in turns if r == "assistant") for c, turns in want.items()}
    assert format_conversations(table.limit(0)).count() == 0
