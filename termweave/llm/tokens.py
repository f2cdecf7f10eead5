"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

Word-level tokenizers drop white space and never join words, so a text's ids
are those of its words in order.  Words repeat a lot: each worker process
keeps the ids of words it has met and runs the tokenizer's model only on new
ones.  Any other tokenizer encodes whole texts directly.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib

import numpy as np
from pyspark import Broadcast
from pyspark.sql import SparkSession

ID_TYPE = np.dtype("<u4")
KEPT_WORDS = 700_000
KEPT_CHARS = 64

#: The split pattern of the word-level tokenizers that can be encoded word by word.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The same words in lower-cased texts of ASCII and accented Latin letters.
_LATIN_WORDS = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|'s|'t|'re|'ve|'m|'ll|'d|[^a-zß-öø-ÿ0-9]+").findall
_LATIN = re.compile(r"[!-~À-ÿ]+").fullmatch
_CHUNKS = re.compile(r"[^ \t\n\r]+").findall


class _Kept(dict):
    """Values by text, computed when first asked for; long texts aren't kept, and a full store starts anew."""

    def __init__(self, compute, most: int):
        super().__init__()
        self._compute = compute
        self._most = most

    def __missing__(self, text: str) -> bytes:
        value = self._compute(text)
        if len(text) <= KEPT_CHARS:
            if len(self) >= self._most:
                self.clear()
            self[text] = value
        return value


class TokenEncoder:
    """Turns texts into little-endian unsigned 32-bit ids, each text ended by ``end_id``."""

    def __init__(self, definition: str, end_id: int, kept_words: int = KEPT_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._end = np.array([end_id], ID_TYPE).tobytes()
        self._word_level = _is_word_level(json.loads(definition))
        added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._has_added = re.compile("|".join(map(re.escape, added)) or r"(?!)").search
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._byte_names = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self._words = _Kept(self._encode_word, kept_words)
        self._chunks = _Kept(self._encode_chunk, kept_words)

    def encode(self, text: str) -> bytes:
        if not self._word_level:
            return self._encode_text(text) + self._end
        return b"".join(map(self._chunks.__getitem__, _CHUNKS(text))) + self._end

    def _encode_text(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        if not _LATIN(chunk) or self._has_added(chunk):
            return self._encode_text(chunk)
        return b"".join(map(self._words.__getitem__, _LATIN_WORDS(chunk.lower())))

    def _encode_word(self, word: str) -> bytes:
        spelled = word if word.isascii() else word.translate(self._byte_names)
        return struct.pack(f"<{len(found := self._model.tokenize(spelled))}I", *[t.id for t in found])


def _is_word_level(definition: dict) -> bool:
    """True for tokenizers that lower-case, drop white space and split by ``WORD_PATTERN``."""
    rules = (definition.get("normalizer") or {}).get("normalizers", [])
    splits = (definition.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return (
        [r["type"] for r in rules] == ["NFC", "Replace", "Lowercase"]
        and [s["type"] for s in splits] == ["Split", "ByteLevel"]
        and splits[0]["pattern"] == {"Regex": WORD_PATTERN}
        and (splits[0]["behavior"], splits[0]["invert"]) == ("Removed", True)
        and not splits[1]["add_prefix_space"]
        and not definition.get("post_processor")
    )


_encoders: dict[tuple[int, int, int], TokenEncoder] = {}


def share_tokenizer(spark: SparkSession, tokenizer_file: str) -> Broadcast:
    """Read the tokenizer file once and send its text (a few MB) to every executor."""
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encoder(definition: Broadcast, end_id: int, kept_words: int = KEPT_WORDS) -> TokenEncoder:
    """This worker process's encoder for a shared tokenizer; 100,000 kept words take about 50 MB."""
    key = (zlib.crc32(definition.value.encode()), end_id, kept_words)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TokenEncoder(definition.value, end_id, kept_words)
    return _encoders[key]


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
