"""Token files and packed sequences against the tokenizer's own ids."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termweave.llm.packing import best_fit, document_pieces, pack_best_fit
from termweave.llm.token_files import pack_ids, read_token_file, unpack_ids, write_token_file
from termweave.llm.tokens import TokenEncoder, default_tokenizer

SCHEMA = "doc_id long, text string, start string"
ROWS = [
    (7, "It's the  END.\n'twas\tnot --'s", "a"), (3, None, None), (9, "", "b"), (5, "Straße ΟΔΟΣ <|endoftext|> 漢字 ½", "c"),
    (3, "same key", "d"), (3, "same key", "d"), (11, "word " * 9000, None), (None, "no key", None), (8, "x" * 5000, None),
]


def direct(text):
    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids + [1]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1), max_size=400))
def test_blocks_unpack_to_the_same_ids(ids):
    assert unpack_ids(pack_ids(np.array(ids, "<u4"))).tolist() == ids


@settings(max_examples=150, deadline=None)
@given(st.text(alphabet=st.sampled_from("aßÀÿ×÷ I'sStT.,-5 \t\n\x0b\x1ć é½Σ|<>漢"), max_size=30))
def test_word_by_word_encoding_equals_whole_texts(text):
    with open(default_tokenizer(), encoding="utf-8") as f:
        encoder = test_word_by_word_encoding_equals_whole_texts.__dict__.setdefault("encoder", TokenEncoder(f.read(), 1))
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == direct(text)


def test_token_file_reads_back_in_key_order(spark, scratch):
    path = f"{scratch}/tokens"
    write_token_file(spark.createDataFrame(ROWS, SCHEMA), path, default_tokenizer(), segment_ids=50)
    got = sorted(read_token_file(spark, path).collect(), key=lambda r: r.start)
    want = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    assert [r.doc_id for r in got] == [r[0] for r in want]
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in got] == [direct(r[1]) for r in want]
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()


def test_empty_table_gives_an_empty_token_file(spark, scratch):
    write_token_file(spark.createDataFrame([], SCHEMA), f"{scratch}/none", default_tokenizer())
    assert read_token_file(spark, f"{scratch}/none").count() == 0


def test_packed_sequences_are_gapless_and_hold_every_piece(spark):
    got = pack_best_fit(document_pieces(spark.createDataFrame(ROWS, SCHEMA), default_tokenizer(), sequence_tokens=64), capacity=64).collect()
    filled: dict[int, int] = {}
    for row in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 64
    cut = [(d, i // 64, i, ids[i : i + 64]) for d, t, _ in ROWS for ids in [direct(t)] for i in range(0, len(ids), 64)]
    want = sorted((str(d), n, at, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for d, n, at, x in cut)
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    assert len(filled) <= -(-sum(r.length for r in got) // 64) + 1


def test_packing_edges(spark):
    assert pack_best_fit(spark.createDataFrame([], "k long, length long")).count() == 0
    with pytest.raises(ValueError, match="offset"):
        pack_best_fit(spark.createDataFrame([(1, 2)], "Offset long, length long"))
    assert len(set(best_fit(np.array([6, 4, 7, 3, 5, 5]), 10).tolist())) == 3
